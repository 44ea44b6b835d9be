"""Format conversations as training windows within a token budget, using only built-in Spark operators.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Within a text, ``<|`` is
escaped by inserting a backslash between the two characters, even if backslashes are already there. This prevents marker
injection, and removing one backslash restores the original text. Roles are percent-encoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.documents import null_to_empty

_START, _END = "<|im_start|>", "<|im_end|>\n"
_MARKER_TOKENS = 4
_BLOCK_KEY = ["conv_id", "block"]


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: at most ``tokens``, with ``history_share`` reserved for up to ``history_turns`` repeated turns.

    Windows are also split at turn numbers that are multiples of ``block_turns``, so a very long conversation is
    formatted across many tasks. History and the system turn carry over between blocks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_share: float = 0.25
    block_turns: int = 1024

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or not 0 <= self.history_share < 1
            or not 0 <= self.history_turns < self.block_turns
        ):
            raise ValueError(f"unusable {self}")


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows of whole turns.

    Each window has the sort keys ``conv_id``, ``block`` and ``window``, plus ``text``, ``n_tokens``, ``over_budget``,
    ``n_repeated``, ``loss_spans`` and ``only_block`` (whether the conversation has a single block). Every turn is new
    in exactly one window. New turns are preceded by ``n_repeated`` context turns: the conversation's first system turn
    and the most recent turns that still fit. Loss spans (zero-based ``start`` and ``length``, in code points) cover
    only the text of new assistant turns.

    ``tokens`` is the token count of each text and defaults to a quarter of its byte length. Turns are never truncated:
    one that exceeds the budget gets its own window, flagged ``over_budget``. Null texts and roles are treated as empty,
    and null ids form one conversation. Null turn numbers sort last, and ties are broken by role and text. Duplicate
    rows are kept as separate turns, other columns are ignored, and empty input returns an empty result.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    estimate = F.ceil(F.octet_length(text) / 4)
    cost = (
        F.greatest(
            estimate if tokens is None else F.coalesce(tokens, estimate), F.lit(0)
        )
        + _MARKER_TOKENS
    )
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(1 << 62)).alias("turn")
    messages = turns.select(
        "conv_id",
        F.struct(turn, role, text, cost.cast("long").alias("tokens")).alias("message"),
    )
    blocks = messages.select(
        "conv_id", _block_id(F.col("message.turn"), budget).alias("block")
    ).distinct()
    windows = _render_windows(
        _build_window_spans(_assign_blocks(messages, blocks, budget), budget), budget
    )
    block_flags = blocks.groupBy("conv_id").agg(
        F.min("block").alias("block"), (F.count("*") == 1).alias("only_block")
    )
    return windows.join(block_flags, _BLOCK_KEY, "left").fillna({"only_block": False})


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs."""
    parts = F.split(text, rf"\Q{_END}\E")
    fields = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: F.split(part, "\n", 2)
    )
    return F.transform(
        fields,
        lambda field: F.struct(
            F.url_decode(F.substr(field[0], F.lit(len(_START) + 1))).alias("role"),
            _unescape(field[1]).alias("text"),
        ),
    )


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substring(text, span["start"] + 1, span["length"])),
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and compute digests of its turns and loss targets.

    Single-block conversations are hashed in the partition that formatted them. Partial digests cannot be merged, so
    longer conversations are aggregated first and must fit in one row, a limit that does not apply to formatting.
    """
    text = F.col("text")
    new_turns = F.filter(parse_turns(text), lambda _, i: i >= F.col("n_repeated"))
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = F.struct(
        "block",
        "window",
        lines.alias("turns"),
        extract_loss_targets(text, F.col("loss_spans")).alias("targets"),
    )
    char_count = F.sum(F.length(text)).alias("formatted_chars")
    blocks = windows.groupBy(*_BLOCK_KEY, "only_block").agg(
        F.sort_array(F.collect_list(parsed)).alias("read"), char_count
    )

    is_only_block = F.col("only_block")
    parsed = F.col("read")
    partials = blocks.withColumns(
        {
            "digests": F.when(is_only_block, _compute_digests(parsed)),
            "read": F.when(~is_only_block, parsed),
        }
    )
    conversations = partials.groupBy("conv_id").agg(
        F.max("digests").alias("digests"),
        F.sort_array(F.flatten(F.collect_list(parsed))).alias("read"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    with_digests = conversations.withColumn(
        "digests", F.coalesce("digests", _compute_digests(parsed))
    )
    return with_digests.select("conv_id", "digests.*", "formatted_chars")


def _compute_digests(parsed: Column) -> Column:
    turns = F.flatten(parsed["turns"])
    targets = F.array_join(F.flatten(parsed["targets"]), "")
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
    )


def _block_id(turn: Column, budget: WindowBudget) -> Column:
    return F.call_function(
        "div", turn - F.pmod(turn, budget.block_turns), F.lit(budget.block_turns)
    )


def _assign_blocks(
    messages: DataFrame, blocks: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Assign each message to its block, adding ``carried`` copies to later ``blocks`` that may need it as context."""
    turn = F.col("message.turn")
    source_block = _block_id(turn, budget)
    target_block = F.explode(
        F.array_distinct(
            F.array(source_block, _block_id(turn + budget.history_turns, budget))
        )
    )
    system_turns = (
        messages.filter("message.role = 'system'")
        .groupBy("conv_id")
        .agg(F.min("message").alias("message"))
    )
    system_copies = blocks.join(
        system_turns.toDF("speaker", "message"),
        F.col("conv_id").eqNullSafe(F.col("speaker")),
    )
    assigned = messages.withColumn("block", target_block).unionByName(
        system_copies.filter(F.col("block") > source_block).drop("speaker")
    )
    return assigned.withColumn("carried", F.col("block") != source_block)


def _build_window_spans(messages: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group the ``new`` messages of each window with the preceding ``system`` turn and ``history``.

    A block's cumulative token count is split at fixed boundaries, and each turn is assigned to the window in which it
    ends. A turn that starts too early to fit that window's capacity gets its own window.
    """
    message = F.col("message")
    window_spec = Window.partitionBy(*_BLOCK_KEY).orderBy("message")
    start = Window.unboundedPreceding
    system = F.first(F.when(message["role"] == "system", message), ignorenulls=True)
    previous_turns = F.array(
        *(
            F.lag(message, i + 1).over(window_spec)
            for i in range(max(budget.history_turns, 1))
        )
    )
    df = messages.withColumns(
        {
            "system": system.over(window_spec.rowsBetween(start, -1)),
            "reserved": system.over(
                window_spec.rowsBetween(start, Window.unboundedFollowing)
            )["tokens"],
            "history": F.slice(previous_turns, 1, budget.history_turns),
            "place": F.row_number().over(window_spec),
        }
    )
    is_zero_cost = (
        F.col("carried") | (message["role"] == "system") & F.col("system").isNull()
    )
    cost = F.when(is_zero_cost, 0).otherwise(message["tokens"])
    df = df.withColumn(
        "end", F.sum(cost).over(window_spec.rowsBetween(start, 0))
    ).filter("NOT carried")

    capacity = F.greatest(budget.tokens - F.coalesce("reserved", F.lit(0)), F.lit(1))
    stride = F.ceil(capacity * (1 - budget.history_share))
    bucket = F.greatest(F.ceil((F.col("end") - capacity) / stride), F.lit(0))
    window_id = 2 * bucket + (F.col("end") - cost >= bucket * stride).cast("long")
    context = F.min_by(F.struct("system", "history"), "place").alias("lead")
    spans = df.groupBy(*_BLOCK_KEY, window_id.alias("window")).agg(
        F.sort_array(F.collect_list(message)).alias("new"), context
    )
    return spans.select(*_BLOCK_KEY, "window", "new", "lead.*")


def _render_windows(spans: DataFrame, budget: WindowBudget) -> DataFrame:
    system = F.array_compact(F.array("system"))
    history = F.filter(
        "history",
        lambda message: message.isNotNull() & ~message.eqNullSafe(F.col("system")),
    )
    spans = spans.withColumns(
        {
            "history": history,
            "spare": budget.tokens - _array_sum(F.concat(system, "new")["tokens"]),
        }
    )
    trimmed_history = F.filter(
        "history",
        lambda _, i: _array_sum(F.slice("history.tokens", 1, i + 1)) <= F.col("spare"),
    )
    spans = spans.withColumn(
        "messages", F.concat(system, F.reverse(trimmed_history), "new")
    )

    def render_message(message: Column) -> Column:
        header = F.concat(F.lit(_START), F.url_encode(message["role"]), F.lit("\n"))
        return F.struct(
            header.alias("head"),
            _escape(message["text"]).alias("body"),
            message["role"].alias("role"),
        )

    def append_span(acc: Column, part: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        start = F.coalesce(
            last["start"] + last["length"] + len(_END), F.lit(0)
        ) + F.length(part["head"])
        return F.array_append(
            acc, F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        )

    n_repeated = F.size("messages") - F.size("new")
    n_tokens = _array_sum(F.col("messages.tokens"))
    spans = spans.withColumns(
        {"parts": F.transform("messages", render_message), "n_repeated": n_repeated}
    )
    body_spans = F.aggregate(
        "parts", F.array().cast("array<struct<start: int, length: int>>"), append_span
    )
    loss_spans = F.filter(
        body_spans,
        lambda _, i: (i >= F.col("n_repeated"))
        & (F.col("parts")[i]["role"] == "assistant"),
    )
    text = F.array_join(
        F.transform(
            "parts", lambda part: F.concat(part["head"], part["body"], F.lit(_END))
        ),
        "",
    )
    size_cols = n_tokens.alias("n_tokens"), (n_tokens > budget.tokens).alias(
        "over_budget"
    )
    return spans.select(
        *_BLOCK_KEY,
        "window",
        text.alias("text"),
        *size_cols,
        "n_repeated",
        loss_spans.alias("loss_spans"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")
