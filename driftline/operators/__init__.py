"""``DataFrame -> DataFrame`` transformations that can be composed directly or with ``DataFrame.transform``."""
