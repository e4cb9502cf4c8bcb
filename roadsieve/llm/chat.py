r"""Format conversations as training windows within a token budget, without Python UDFs.

Each turn is rendered as ``<turn>role\ntext</turn>\n``. In roles and texts, a ``<`` that starts either delimiter is
escaped as ``&lt;``, and an ``&`` that starts an escape sequence as ``&amp;``. Text is otherwise unchanged, cannot
inject a turn, and is restored exactly by ``unescape``.

Budget-sized frames slide over the cumulative token count, overlapping by the tokens reserved for history. Each turn
is assigned to the first frame that fully contains it, or to its own window if no frame does.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

OPEN, CLOSE = "<turn>", "</turn>\n"

# Estimated per-turn token overhead for the delimiters, the role and its line break.
_TEMPLATE_TOKENS = 4
_SECTION_KEY = ["conv_id", "section"]
# Rows with a null turn number sort last.
_MAX_TURN = (1 << 63) - 1


def format_chats(
    turns_df: DataFrame,
    *,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    section_turns: int = 4096,
    tokens: Column | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows of whole turns.

    Each window starts with the conversation's first system turn, if it precedes the window, and as many of the last
    ``history_turns`` turns as fit. These are context only: each assistant text contributes to the loss in exactly one
    window. ``tokens`` supplies exact token counts; by default words and punctuation marks are counted. Output columns:

    - ``conv_id``, plus ``section`` and ``part``, which order a conversation's windows;
    - ``text`` and ``n_tokens``;
    - ``n_repeated``: the number of leading context turns;
    - ``loss_spans``: zero-based code point offsets of the non-context assistant texts, ``end`` exclusive;
    - ``over_budget``: whether the window exceeds the budget, which can happen because turns are never truncated.

    A new section and window start every ``section_turns`` turn numbers, so very long conversations are spread across
    tasks to avoid skew. Ties in ``turn`` are broken by role and text, null turns sort last, and duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= history_tokens < budget or not 0 <= history_turns <= section_turns:
        raise ValueError(
            "history must be smaller than the budget and no longer than a section"
        )
    token_count = (
        regexp_count("text", lit(r"(?U)\w+|[^\w\s]")) if tokens is None else tokens
    )
    normalised_df = turns_df.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(token_count.cast("long"), lit(0)) + _TEMPLATE_TOKENS).alias("tokens"),
    )
    assigned_df = _assign_turns_to_windows(
        _split_into_sections(normalised_df, section_turns, history_turns),
        budget,
        history_turns,
        history_tokens,
    )
    return _render_windows(assigned_df, budget)


def escape(text: Column) -> Column:
    """Escape chat template delimiters in a string."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"), "<(?=/?turn>)", "&lt;"
    )


def unescape(text: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    for entity, char in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = replace(text, lit(entity), lit(char))
    return text


def parse_turns(window_text: Column) -> Column:
    """Parse a rendered window into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(OPEN) + 1)), "\n", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(window_text, CLOSE), ""), parse_turn)


def _split_into_sections(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign section numbers and copy the system turn and preceding history into each, flagged as ``borrowed``."""
    section_offset = pmod("turn", lit(section_turns))
    section = expr(f"turn div {section_turns:d}") - when(
        col("turn") % section_turns < 0, 1
    ).otherwise(0)
    sectioned_df = turns_df.withColumns({"section": section, "borrowed": lit(False)})
    is_overlap = section_offset >= section_turns - history_turns
    history_df = sectioned_df.filter(is_overlap & (col("turn") < _MAX_TURN)).withColumn(
        "section", col("section") + 1
    )
    first_system_df = (
        sectioned_df.filter("role = 'system'")
        .groupBy("conv_id")
        .agg(
            F.min(
                struct("turn", "role", "text", "tokens", col("section").alias("home"))
            ).alias("first")
        )
        .select(col("conv_id").alias("opened"), "first.*")
    )
    system_df = (
        sectioned_df.select(*_SECTION_KEY)
        .distinct()
        .join(first_system_df, col("conv_id").eqNullSafe(col("opened")))
        .filter(col("section") > col("home") + is_overlap.cast("int"))
        .drop("opened", "home")
    )
    context_df = (
        history_df.drop("borrowed")
        .unionByName(system_df)
        .withColumn("borrowed", lit(True))
    )
    return sectioned_df.unionByName(context_df)


def _assign_turns_to_windows(
    turns_df: DataFrame, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Assign each turn a ``part`` by cumulative token count, and attach its preceding ``system`` and ``history``."""
    section_window = Window.partitionBy(*_SECTION_KEY).orderBy("turn", "role", "text")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_system = col("role") == "system"

    header = concat(
        lit(OPEN), replace(escape(col("role")), lit("\n"), lit("&#10;")), lit("\n")
    )
    context_turn = struct("before", "tokens", "written")
    capacity = greatest(budget - col("system_tokens"), lit(1))
    stride = greatest(capacity - history_tokens, ceil(capacity / 2))
    frame_index = greatest(
        ceil((col("before") + col("tokens") - capacity) / stride), lit(0)
    )
    recent_turns = collect_list(context_turn).over(
        section_window.rowsBetween(-max(history_turns, 1), -1)
    )
    system_tokens = first(when(is_system, col("tokens")), ignorenulls=True)
    return (
        turns_df.withColumns(
            {
                "before": zeroifnull(F.sum("tokens").over(preceding_window)),
                "system_tokens": zeroifnull(system_tokens.over(unbounded_window)),
            }
        )
        .withColumn("written", concat(header, escape(col("text")), lit(CLOSE)))
        .withColumns(
            {
                "header_chars": length(header),
                "chars_before": zeroifnull(
                    F.sum(length("written")).over(preceding_window)
                ),
                "system": first(when(is_system, context_turn), ignorenulls=True).over(
                    preceding_window
                ),
                "history": F.slice(recent_turns, 1, history_turns),
                "part": 2 * frame_index
                - (col("before") < frame_index * stride).cast("int"),
            }
        )
        .filter("NOT borrowed")
    )


def _render_windows(assigned_df: DataFrame, budget: int) -> DataFrame:
    turn_struct = struct(
        "chars_before",
        "header_chars",
        "written",
        (col("role") == "assistant").alias("is_target"),
    )
    windows_df = assigned_df.groupBy(*_SECTION_KEY, "part").agg(
        array_sort(collect_list(turn_struct)).alias("own"),
        F.sum("tokens").alias("own_tokens"),
        F.max(col("before") + col("tokens")).alias("through"),
        min_by("system", "before").alias("system"),
        min_by("history", "before").alias("history"),
    )

    def fits_budget(history_turn: Column) -> Column:
        system_tokens = when(
            col("system.before") < history_turn["before"], col("system.tokens")
        ).otherwise(0)
        return system_tokens + col("through") - history_turn["before"] <= budget

    def get_loss_span(target: Column) -> Column:
        start = col("shift") + target["chars_before"]
        end = start + length(target["written"]) - len(CLOSE)
        return struct(
            (start + target["header_chars"]).cast("int").alias("start"),
            end.cast("int").alias("end"),
        )

    context_turns = array_union(
        array_compact(array("system")), F.filter("history", fits_budget)
    )
    context_text = array_join(col("context.written"), "")
    n_tokens = aggregate(
        "context", col("own_tokens"), lambda acc, turn: acc + turn["tokens"]
    )
    return (
        windows_df.withColumn("context", sort_array(context_turns))
        .withColumn("shift", length(context_text) - col("own")[0]["chars_before"])
        .select(
            *_SECTION_KEY,
            "part",
            concat(context_text, array_join(col("own.written"), "")).alias("text"),
            n_tokens.alias("n_tokens"),
            size("context").alias("n_repeated"),
            transform(
                F.filter("own", lambda turn: turn["is_target"]), get_loss_span
            ).alias("loss_spans"),
            (n_tokens > budget).alias("over_budget"),
        )
    )
