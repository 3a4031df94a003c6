"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as `<|turn|>role<|content|>...<|end|>` followed by a newline. Text parts are
copied with their control tokens escaped. Images, audio and documents become placeholders such as
`<|image|>`, and their URIs and expanded token counts are listed alongside the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chandlery.functions import column_map, literal, literal_list, aliased_columns, over
from chandlery.llm.corpus import let

PART_TYPES = ("text", "image", "audio", "document")
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, "
    "seconds: double, pages: int>"
)
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
_TURN_PATTERN = rf"(?s)\Q{TURN}\E(.*?)\Q{END}\E"

# Matches what follows the opening bracket of a control token in this template or common tokenizers.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: str) -> str:
    """Return SQL that adds a backslash after the opening bracket of each control token."""
    pattern = rf"([<\[]\\*+){_CONTROL_TOKEN_LOOKAHEAD}"
    replacement = r"$1\\"
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def unescape(text: str) -> str:
    """Return SQL that reverses `escape`."""
    pattern = rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}"
    return f"regexp_replace({text}, {literal(pattern)}, '$1$2')"


@dataclass(frozen=True)
class PartVisitor:
    """Builds the SQL for the rendered text and expanded token count of each part type.

    Override a `visit_*` method to customize one type. Missing or non-positive sizes default to the
    minimum size. Token counts for text are estimated from its byte length.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    bytes_per_token: int = 4

    def visit(self, part: str) -> str:
        """Dispatch on the part's type, treating unknown types as text."""
        handlers = {
            part_type: getattr(self, f"visit_{part_type}") for part_type in PART_TYPES
        }
        cases = (
            f"WHEN '{part_type}' THEN {handler(part)}"
            for part_type, handler in handlers.items()
        )
        return f"CASE {part}.type {' '.join(cases)} ELSE {self.visit_text(part)} END"

    def visit_text(self, part: str) -> str:
        """Render the text with its control tokens escaped."""
        text = f"make_valid_utf8(coalesce({part}.text, ''))"
        tokens = f"ceil(octet_length({text}) / {self.bytes_per_token})"
        return self._flat("text", escape(text), "string(NULL)", tokens)

    def visit_image(self, part: str) -> str:
        """Render an image placeholder, counting one token per square patch."""
        patch_cols, patch_rows = (
            f"ceil(greatest({part}.{dimension}, 1) / {self.patch_pixels})"
            for dimension in ("width", "height")
        )
        return self._placeholder("image", part, f"{patch_cols} * {patch_rows}")

    def visit_audio(self, part: str) -> str:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        frames = f"ceil(nanvl({part}.seconds, 0) * {self.tokens_per_second})"
        return self._placeholder(
            "audio", part, f"least(greatest({frames}, 1), {2**31}L)"
        )

    def visit_document(self, part: str) -> str:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        tokens = f"greatest({part}.pages, 1L) * {self.tokens_per_page}"
        return self._placeholder("document", part, tokens)

    def _placeholder(self, part_type: str, part: str, tokens: str) -> str:
        return self._flat(part_type, f"'<|{part_type}|>'", f"{part}.uri", tokens)

    @staticmethod
    def _flat(part_type: str, rendered: str, uri: str, tokens: str) -> str:
        return f"struct('{part_type}' AS type, {rendered} AS shown, {uri} AS uri, {tokens} AS tokens)"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` column to a single-element `parts` array."""
    return turns.selectExpr(
        "conv_id", "turn", "role", f"array({_text_part('text')}) AS parts"
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `parts` as one `formatted` text per conversation.

    `loss_spans` (zero-based `start` and `length`, in code points) cover the text parts of
    `trained_role`. `attachments` lists each placeholder's `start`, `type`, `uri` and `tokens` in
    order, and `n_tokens` is the total token count of all parts after expansion.

    Turns are sorted by turn number, nulls last, with ties broken by role and content. Duplicate
    rows are kept. Null roles, parts and texts are treated as empty, rows with a null `conv_id` are
    dropped, and other columns are ignored. If a conversation may be too large for one row, set
    `turns_per_row` to split it by turn number into multiple rows, indexed by `section`.
    """
    section = (
        f"coalesce(floor(turn / {turns_per_row}), {2**63 - 1})"
        if turns_per_row
        else "0L"
    )
    normalized = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"{section} AS section",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        f"transform({_merge_adjacent_text_parts('parts')}, part -> {visitor.visit('part')}) AS parts",
    )
    rendered = normalized.withColumns(
        column_map(
            header=f"concat({literal(TURN)}, {escape('role')}, {literal(CONTENT)})"
        )
    )
    turn_length = f"aggregate(parts, length(header) + {len(END)}L, (n, part) -> n + length(part.shown))"
    preceding_window = over(
        ["conv_id", "section"],
        "turn NULLS LAST, role, parts",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    parts_with_offsets = let(
        "starts",
        "aggregate(parts, array(start + length(header)), "
        "(known, part) -> array_append(known, element_at(known, -1) + length(part.shown)))",
        "transform(parts, (part, n) -> struct(starts[n] AS start, starts[n + 1] - starts[n] "
        f"AS length, part.type, part.uri, part.tokens, role = {literal(trained_role)} AS trains))",
    )
    text = f"concat(header, concat_ws('', parts.shown), {literal(END)})"
    turn_struct = f"struct(start, {text} AS text, {parts_with_offsets} AS parts) AS one"
    grouped = (
        rendered.withColumns(
            column_map(start=f"coalesce(sum({turn_length}) {preceding_window}, 0)")
        )
        .selectExpr("conv_id", "section", turn_struct)
        .groupBy("conv_id", "section")
        .agg(*aliased_columns(turns="sort_array(collect_list(one))"))
    )

    def select_parts(condition: str, *fields: str) -> str:
        projection = ", ".join(f"part.{name} AS {name}" for name in fields)
        parts = f"filter(flatten(turns.parts), part -> {condition})"
        return f"transform({parts}, part -> struct({projection}))"

    return grouped.select(
        "conv_id",
        "section",
        *aliased_columns(
            formatted="concat_ws('', turns.text)",
            loss_spans=select_parts(
                "part.type = 'text' AND part.trains", "start", "length"
            ),
            attachments=select_parts(
                "part.type <> 'text'", "start", "type", "uri", "tokens"
            ),
            n_tokens="aggregate(flatten(turns.parts), 0L, (n, part) -> n + part.tokens)",
        ),
    )


def parse_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Add unescaped `turns` and `loss_text` columns, parsed from `formatted` and `loss_spans` only."""
    bodies = f"regexp_extract_all(formatted, {literal(_TURN_PATTERN)}, 1)"
    role, text = (
        unescape(f"substring_index(body, {literal(CONTENT)}, {index})")
        for index in (1, -1)
    )
    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text.
    span_bytes = "substring(points, int(4 * span.start) + 1, int(4 * span.length))"
    span_text = unescape(f"decode(concat(X'0000FEFF', {span_bytes}), 'UTF-32')")
    loss_text = f"concat_ws('', transform(loss_spans, span -> {span_text}))"
    return conversations.withColumns(
        column_map(
            turns=f"transform({bodies}, body -> struct({role} AS role, {text} AS text))",
            loss_text=let("points", "encode(formatted, 'UTF-32')", loss_text),
        )
    )


def compute_digests(conversations: DataFrame) -> DataFrame:
    """Return sizes and SHA-256 digests of the parsed conversations, to verify a lossless round trip."""
    serialized_turns = "concat_ws('', transform(turns, one -> concat(one.role, '\\n', one.text, '\\n')))"
    return parse_formatted_conversations(conversations).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "bigint(size(attachments)) AS n_attachments",
        "n_tokens",
    )


def _text_part(text: str) -> str:
    return (
        f"CAST(struct('text', {text}, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    )


def _merge_adjacent_text_parts(parts: str) -> str:
    """Return SQL that merges adjacent text parts, so no control token can form across a boundary."""
    is_attachment = f"next.type IN ({literal_list(PART_TYPES[1:])})"
    merged_part = _text_part("concat_ws('', element_at(done, -1).text, next.text)")
    return (
        f"aggregate(coalesce({parts}, array()), CAST(array() AS array<{PART_SCHEMA}>), (done, next) -> "
        f"CASE WHEN {is_attachment} THEN array_append(done, next) "
        "WHEN try_element_at(done, -1).type = 'text' "
        f"THEN array_append(slice(done, 1, size(done) - 1), {merged_part}) "
        f"ELSE array_append(done, {_text_part('next.text')}) END)"
    )
