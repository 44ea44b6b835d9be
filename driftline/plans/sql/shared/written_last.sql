modified_at DESC, file_path DESC, line_no DESC
