"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected as structs and sorted, consecutive turns with the same role are merged into a
block by array aggregation, and the blocks are concatenated. Control strings in the text are escaped and merged turns
are separated by a delimiter, so ``parse_turns`` recovers the original turns exactly.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.documents import store
from pinglake.llm.expressions import let
from pinglake.operators.ordered import scan
from pinglake.operators.skew import lookup_join

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit a formatted conversation.

    The layout is ``begin``, then per block ``open`` role ``body`` text (``more`` text)... ``close``, then ``end``.
    ``reserved`` lists additional strings that a model would interpret as control tokens. In texts and roles, the n-th
    control string is escaped as ``&n;``, and ``&`` itself as ``&0;``.
    """

    begin: str = "<s>"
    end: str = "</s>"
    open: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for token, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if (
                overlaps
                or (token in other and token != other)
                or not token.strip("0123456789")
                or set(token) & set("&;")
            ):
                raise ValueError(
                    f"The control string {token!r} could be mistaken for an escape or for {other!r}"
                )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("Control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must be escaped in texts and roles."""
        return (
            self.begin,
            self.end,
            self.open,
            self.body,
            self.more,
            self.close,
            *self.reserved,
        )

    def escape(self, value: Column) -> Column:
        """Replace ``&`` and every control string in ``value`` with its escape sequence."""
        for index, control in enumerate(("&", *self.controls)):
            value = F.replace(value, F.lit(control), F.lit(f"&{index};"))
        return value

    def unescape(self, value: Column) -> Column:
        """Restore the strings replaced by ``escape``."""
        for index, control in reversed(list(enumerate(("&", *self.controls)))):
            value = F.replace(value, F.lit(f"&{index};"), F.lit(control))
        return value


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (``role``, ``texts``) blocks."""

    def collect_run_starts(starts: Column, i: Column) -> Column:
        role_changed = ~turns[i]["role"].eqNullSafe(F.get(turns, i - 1)["role"])
        return F.when(role_changed, F.array_append(starts, i)).otherwise(starts)

    def build_block(start: Column, end: Column) -> Column:
        block_turns = F.slice(turns, start + 1, F.coalesce(end, F.size(turns)) - start)
        return F.struct(
            turns[start]["role"].alias("role"), block_turns["text"].alias("texts")
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        collect_run_starts,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_block
        ),
    )


def _build_segments(
    blocks: Column, template: ChatTemplate, loss_roles: tuple[str, ...]
) -> Column:
    """Build one segment per turn: ``text``, the delimiters ``before`` and ``after`` it, and loss flag ``learned``."""

    def block_to_segments(block: Column) -> Column:
        header = F.concat(
            F.lit(template.open), template.escape(block["role"]), F.lit(template.body)
        )
        return F.transform(
            block["texts"],
            lambda text, i: F.struct(
                F.when(i == 0, header).otherwise(template.more).alias("before"),
                text.alias("text"),
                F.when(i == F.size(block["texts"]) - 1, template.close)
                .otherwise("")
                .alias("after"),
                block["role"].isin(*loss_roles).alias("learned"),
            ),
        )

    return F.flatten(F.transform(blocks, block_to_segments))


def _compute_loss_spans(segments: Column, start_offset: int) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("place"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["place"] + F.length(segment["before"])
        length = F.length(segment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(segment["learned"], extended_spans).otherwise(acc["spans"])
        return make_state(start + length + F.length(segment["after"]), spans)

    initial_state = make_state(
        F.lit(start_offset), F.array().cast("array<struct<start: int, length: int>>")
    )
    return F.aggregate(segments, initial_state, add_segment, lambda acc: acc["spans"])


def _with_part_index(df: DataFrame, part_size: int) -> DataFrame:
    """Add ``part``, the turn's rank within its ``conversation`` integer-divided by ``part_size``.

    Only conversations that span multiple parts are ranked. Ranks are computed per slice to spread the work over tasks.
    """
    turn_counts = df.groupBy("conversation").count()
    long_keys = store(
        turn_counts.filter(F.col("count") > part_size).select("conversation")
    )
    if long_keys.isEmpty():
        return df.selectExpr("*", "0L AS part")
    short_df, long_df = (
        lookup_join(df, long_keys, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    ranked_df = scan(
        long_df,
        ["conversation"],
        ["turn", "role", "text"],
        running={"rank": "1"},
        slice_by=f"turn DIV {part_size}",
    )
    return short_df.selectExpr("*", "0L AS part").union(
        ranked_df.selectExpr(*df.columns, f"nvl(rank, 0) DIV {part_size}")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``formatted`` text per ``conv_id`` and ``part``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text whose role is in
    ``loss_roles``. A new ``part`` starts every ``turns_per_part`` turns, so very long conversations are distributed
    across tasks without truncation. Null roles and texts are treated as empty strings. Null turn numbers sort first,
    ties are broken by role and text, and duplicate rows are kept. Rows with a null id form a single conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        f"nvl(bigint(turn), {-(2**63)}) AS turn",
        *(f"nvl(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    grouped_df = (
        _with_part_index(normalized_df, turns_per_part)
        .groupBy("conversation.conv_id", "part")
        .agg(F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns"))
    )
    escaped = F.transform(
        "turns", lambda turn: turn.withField("text", template.escape(turn["text"]))
    )
    segments_df = grouped_df.withColumn(
        "segments",
        _build_segments(let(escaped, _merge_adjacent_turns), template, loss_roles),
    )
    rendered = F.transform(
        "segments",
        lambda segment: F.concat(segment["before"], segment["text"], segment["after"]),
    )
    return segments_df.select(
        "conv_id",
        "part",
        F.concat(
            F.lit(template.begin), F.array_join(rendered, ""), F.lit(template.end)
        ).alias("formatted"),
        _compute_loss_spans(F.col("segments"), len(template.begin)).alias("loss_spans"),
    )


def _split_on_literal(value: Column, delimiter: str) -> Column:
    return F.split(
        value, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its (``role``, ``text``) turns."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(F.substring_index(block, template.body, 1))
        content = F.substring_index(
            F.substring_index(block, template.close, 1), template.body, -1
        )
        texts = F.transform(
            _split_on_literal(content, template.more),
            lambda text: template.unescape(text),
        )
        return F.transform(
            texts, lambda text: F.struct(role.alias("role"), text.alias("text"))
        )

    return F.flatten(
        F.transform(
            F.filter(_split_on_literal(formatted, template.open), lambda _, i: i > 0),
            parse_block,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
    )
    return template.unescape(F.array_join(texts, ""))
