"""Format conversations of typed content parts for training, using only built-in DataFrame functions.

    <turn user>
    What is in <image 1>?</turn>
    <turn assistant>
    A cat &amp; a dog.</turn>

``&``, ``<`` and ``>`` are escaped in roles and text, so content cannot be mistaken for a marker and can be parsed back
losslessly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.expressions import cut, encode_utf32, let, exclusive_scan, span
from closebell.llm.joins import lookup_join

TURNS_PER_ROW = 1024

# Schema of a content part. Its type is "text" or one of the attachment types.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

# Maps each attachment type to the file extensions that identify its URLs in plain text.
_ATTACHMENT_EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "wav|mp3|flac|ogg",
    "document": "pdf|docx?|pptx?",
}
_ATTACHMENT_URL_PATTERN = (
    rf"https?://[^\s<>\"]{{1,2000}}\.(?i:{'|'.join(_ATTACHMENT_EXTENSIONS.values())})\b"
)
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_PLACEHOLDER_PATTERN = "<[a-z]+ ([0-9]+)>"
_TURN_START = "<turn "
_ROLE_END = ">\n"
_TURN_END = "</turn>\n"


@dataclass(frozen=True)
class PartVisitor:
    """Computes a model's token count for each type of content part. Subclass it to support another model.

    An attachment without size metadata counts as one tile, one second or one page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Convert a part to an output item. Parts with an unknown or null type are treated as text."""
        item = _build_item("text", _escape(part["text"]), self.text(part))
        for kind, count_tokens in (
            ("image", self.image),
            ("audio", self.audio),
            ("document", self.document),
        ):
            item = F.when(
                part["type"] == kind,
                _build_item(kind, F.lit(None), count_tokens(part), part["uri"]),
            ).otherwise(item)
        return item

    def text(self, part: Column) -> Column:
        """Estimate the token count at four bytes per token."""
        return F.ceil(F.coalesce(F.octet_length(part["text"]), F.lit(0)) / 4)

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        return _ceil_at_least_one(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _ceil_at_least_one(part["pages"]) * self.tokens_per_page


def build_content_part(**fields: Column) -> Column:
    """Build a content part struct, filling any omitted ``PART_FIELDS`` with null."""
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def parse_content_parts(text: Column) -> Column:
    """Split plain text into content parts, converting image, audio and document URLs to attachments."""

    def build_parts(segment: Column, url: Column) -> Column:
        kind = F.coalesce(
            *(
                F.when(url.rlike(rf"(?i)\.({extensions})$"), kind)
                for kind, extensions in _ATTACHMENT_EXTENSIONS.items()
            )
        )
        attachment = F.when(url.isNotNull(), build_content_part(type=kind, uri=url))
        return F.array(
            F.when(segment != "", build_content_part(type=F.lit("text"), text=segment)),
            attachment,
        )

    urls = F.regexp_extract_all(text, F.lit(_ATTACHMENT_URL_PATTERN), 0)
    return F.array_compact(
        F.flatten(F.zip_with(F.split(text, _ATTACHMENT_URL_PATTERN), urls, build_parts))
    )


def format_chats(
    messages_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``parts``) into one ``text`` per conversation.

    The output also has ``loss_spans`` covering all ``trained_role`` content, ``attachments`` in placeholder order with
    ``type``, ``uri`` and ``tokens``, and the expanded token count ``n_tokens``. Offsets are in code points and
    end-exclusive. A conversation of up to ``turns_per_row`` turns is one row with a null ``section``. Longer ones are
    split into rows of at most roughly that many turns, regardless of turn numbering, so that no task has to hold the
    whole conversation. Sort those rows by ``section`` to restore their order. Message text is never split or truncated.

    Every input row is a turn; duplicates are kept. Null turns sort last, and ties within a section are broken by role,
    then parts. A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    start_marker = _build_item(
        "marker",
        F.concat(F.lit(_TURN_START), _escape(role), F.lit(_ROLE_END)),
        F.lit(2),
    )
    content = F.transform(
        F.array_compact(F.coalesce("parts", F.array())), visitor.visit
    )
    items = F.concat(
        F.array(start_marker),
        content,
        F.array(_build_item("marker", F.lit(_TURN_END), F.lit(1))),
    )
    items = F.transform(
        items,
        lambda item: item.withField(
            "loss", (role == trained_role) & (item["type"] != "marker")
        ),
    )

    turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, items.alias("items")))
    )
    by_section = _with_sections(messages_df, turns_per_row).groupBy(
        "conv_id", "section"
    )
    chats_df = by_section.agg(F.flatten(turns["items"]).alias("items"))
    chats_df = chats_df.withColumn(
        "items", let(_with_placeholders(F.col("items")), _with_offsets)
    )

    loss_items = F.filter("items", lambda item: item["loss"])
    attachments = F.filter(
        "items", lambda item: item["type"].isin(*_ATTACHMENT_EXTENSIONS)
    )
    return chats_df.select(
        "conv_id",
        "section",
        F.array_join("items.text", "").alias("text"),
        F.transform(loss_items, lambda item: span(item["start"], item["end"])).alias(
            "loss_spans"
        ),
        F.transform(attachments, lambda item: item.dropFields("text", "loss")).alias(
            "attachments"
        ),
        F.aggregate(
            "items.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_tokens"),
    )


def parse_turns(text: Column, attachments: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and plain ``text``, replacing placeholders with their URIs."""

    def parse_turn(formatted_turn: Column) -> Column:
        fields = F.split(
            F.substr(formatted_turn, F.lit(len(_TURN_START) + 1)), _ROLE_END, 2
        )
        return F.struct(
            _unescape(fields[0]).alias("role"),
            _to_plain_text(fields[1], attachments).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_trained_text(
    text: Column, loss_spans: Column, attachments: Column
) -> Column:
    """Concatenate the formatted text covered by ``loss_spans`` and return it as plain text."""

    def extract_spans(utf32_text: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda loss_span: cut(utf32_text, loss_span["start"], loss_span["end"]),
        )

    return _to_plain_text(
        F.array_join(let(encode_utf32(text), extract_spans), ""), attachments
    )


def _with_sections(messages_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign a ``section`` to messages in long conversations, normally a range of ``turns_per_row`` turn numbers.

    Null or duplicate turn numbers can skew a range to more than twice that many messages. A skewed range is split by
    turn number and salted. The salt is a hash of the message's rank within its sorted partition, so exact duplicates
    are also spread out and task retries assign the same salts.
    """
    range_index = F.expr(f"turn div {turns_per_row:d}").alias("number")
    keys = F.struct("conv_id").alias("chat"), F.struct("conv_id", range_index).alias(
        "range"
    )
    keyed_df = messages_df.select("conv_id", "turn", "role", "parts", *keys)
    ranked_df = keyed_df.sortWithinPartitions(*keyed_df.columns).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    for key, threshold in ("chat", turns_per_row), ("range", 2 * turns_per_row):
        counts_df = keyed_df.groupBy(key).agg(F.count("*").alias(f"in_{key}"))
        ranked_df = lookup_join(
            ranked_df, counts_df.filter(F.col(f"in_{key}") > threshold), counts_df
        )
    num_salts = F.ceil(F.col("in_range") / turns_per_row)
    salted_key = F.when(
        num_salts.isNotNull(), F.array("turn", F.pmod(F.xxhash64("rank"), num_salts))
    ).alias("lot")
    section = F.struct(F.isnull("turn").alias("unnumbered"), range_index, salted_key)
    return ranked_df.withColumn("section", F.when(F.isnotnull("in_chat"), section))


def _build_item(
    kind: str, text: Column, token_count: Column, uri: Column | None = None
) -> Column:
    """Build an output item struct. An attachment's text is null until its placeholder is assigned."""
    return F.struct(
        F.lit(kind).alias("type"),
        text.cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        token_count.cast("long").alias("tokens"),
    )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _with_placeholders(items: Column) -> Column:
    def add_placeholder(item: Column, index: Column) -> Column:
        return item.withField(
            "text",
            F.coalesce(
                item["text"], F.format_string("<%s %d>", item["type"], index + 1)
            ),
        )

    return F.zip_with(
        items,
        exclusive_scan(
            F.transform(items, lambda item: item["text"].isNull().cast("int"))
        ),
        add_placeholder,
    )


def _with_offsets(items: Column) -> Column:
    def add_offsets(item: Column, start: Column) -> Column:
        return item.withField("start", start).withField(
            "end", start + F.length(item["text"])
        )

    return F.zip_with(
        items,
        exclusive_scan(F.transform(items, lambda item: F.length(item["text"]))),
        add_offsets,
    )


def _escape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(""))


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def _to_plain_text(content: Column, attachments: Column) -> Column:
    def decode_segment(segment: Column, attachment_number: Column) -> Column:
        return F.concat_ws(
            "",
            _unescape(segment),
            F.element_at(attachments, attachment_number.cast("int"))["uri"],
        )

    def split_and_decode(text: Column) -> Column:
        return F.zip_with(
            F.split(text, _PLACEHOLDER_PATTERN),
            F.regexp_extract_all(text, F.lit(_PLACEHOLDER_PATTERN), 1),
            decode_segment,
        )

    return F.array_join(let(content, split_and_decode), "")
