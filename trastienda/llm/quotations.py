"""Reconstruct reply threads from messages that quote each other, and strip the quotes.

Messages are parsed once, during the scan. Numbering, linking and ordering then use only hashes and
numbers, and each text is shuffled at most once, with its quotes removed. Long conversations are
never collected into a single task, so conversation sizes can be arbitrarily skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.expressions import let, split_where
from trastienda.llm.reply_trees import order_depth_first
from trastienda.llm.tasks import text_hash, text_or_empty
from trastienda.operators.frames import materialise, staged
from trastienda.operators.joins import skew_aware_join
from trastienda.operators.ordered import with_rank

# The prefix of a quoted line, and the attribution line that introduces a quote.
QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
ATTRIBUTION_PATTERN = r"(?:wrote|writes|said|escribió|a écrit|schrieb.{0,80}) ?:\s*$"
SENTENCE_TERMINATORS = ".!?"
# Characters ignored when matching passages. Listing a-z first skips most Unicode lookups.
NON_ALPHANUMERIC_PATTERN = r"[^a-z\n\p{L}\p{N}]+"

_MESSAGE_KEY = ["conv_id", "message_no"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages (`conv_id`, `turn`, `role`, `text`) into reply threads.

    Messages get a 1-based `message_no` in turn order. A quoted passage is attributed to the first
    earlier message in its conversation that contains it unquoted, ignoring case, punctuation and
    line wrapping. A message's parent is the source it quotes at the lowest nesting level, with ties
    broken by greatest quoted length and then by recency. If no quote matches, the parent is the
    previous message.

    The result has each message's 0-based `position` in depth-first order, its `depth`, `reply_to`,
    whether that link was `found_by` quote or turn, the `sources` of all its quotes, and its `text`
    with quotes and attribution lines removed.

    Rows are deduplicated, and those with a null `conv_id` are dropped. Null text is treated as
    empty. Null turns sort last, and equal turns are ordered by role and text hash. Texts are read
    in full, empty input yields empty output, and other columns are ignored.
    """
    valid_messages = messages.select("conv_id", "turn", "role", text_or_empty()).dropna(
        subset="conv_id"
    )
    parsed = materialise(
        valid_messages.withColumn("lines", parse_quote_levels(F.col("text"))).select(
            *("conv_id", "turn", "role", text_hash()),
            F.monotonically_increasing_id().alias("row_no"),
            extract_unquoted_text(F.col("lines")).alias("text"),
            extract_passages(F.col("lines")).alias("passages"),
        )
    )
    with staged(_number_messages(parsed)) as numbered:
        with_passages = numbered.join(parsed.select("row_no", "passages"), "row_no")
        linked = materialise(
            _with_reply_links(numbered, _find_quote_sources(with_passages))
        )
    threaded = linked.join(order_depth_first(linked), _MESSAGE_KEY)
    return threaded.join(parsed.select("row_no", "text"), "row_no").select(
        *("conv_id", "position", "depth", "message_no", "turn", "role"),
        *("reply_to", "found_by", "sources", "text"),
    )


def parse_quote_levels(text: Column) -> Column:
    """Parse each line of a message into its quote `level` and `body`, dropping attributions."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            next_line = F.when(_is_blank(next_line), F.get(lines, index + 2)).otherwise(
                next_line
            )
            opens_quote = F.coalesce(next_line["level"] > line["level"], F.lit(False))
            return ~(opens_quote & line["body"].rlike(ATTRIBUTION_PATTERN))

        return F.filter(lines, should_keep)

    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted `lines`, trimming leading and trailing empty lines."""
    text = F.array_join(F.filter(lines, lambda line: line["level"] == 0)["body"], "\n")
    return F.btrim(text, F.lit("\n"))


def extract_passages(lines: Column) -> Column:
    """Return the `level`, `digest` and `weight` of each normalised line and sentence.

    Sentences match quotes that were rewrapped; lines match quotes that are not full sentences.
    """

    def is_paragraph_start(previous: Column, line: Column) -> Column:
        return (previous["level"] != line["level"]) | _is_blank(previous)

    def extract_from_paragraph(paragraph: Column) -> Column:
        def build_passage(text: Column) -> Column:
            level = paragraph[0]["level"].alias("level")
            weight = F.length(text).alias("weight")
            return F.struct(level, F.xxhash64(text).alias("digest"), weight)

        def get_lines_and_sentences(bodies: Column) -> Column:
            full_lines = F.transform(bodies, lambda body: F.replace(body, F.lit("\n")))
            return F.concat(full_lines, F.split(F.array_join(bodies, ""), "\n"))

        bodies = F.transform(paragraph["body"], _normalise)
        return F.transform(let(bodies, get_lines_and_sentences), build_passage)

    passages = F.flatten(
        F.transform(split_where(lines, is_paragraph_start), extract_from_paragraph)
    )
    return F.filter(passages, lambda passage: passage["weight"] > 0)


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping one `row_no` for each, and assign their `message_no`."""
    distinct = parsed.groupBy("conv_id", "turn", "role", "text_hash")
    distinct = distinct.agg(F.min("row_no").alias("row_no"))
    ranked = with_rank(
        distinct, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text_hash"]
    )
    return ranked.withColumnsRenamed({"rank": "message_no", "group_rows": "n_messages"})


def _with_reply_links(numbered: DataFrame, quotes: DataFrame) -> DataFrame:
    parent = F.min_by("source", F.struct("level", -F.col("weight"), -F.col("source")))
    sources = F.array_sort(
        F.collect_list(F.struct("level", F.col("source").alias("message_no")))
    )
    quote_links = quotes.groupBy(*_MESSAGE_KEY).agg(
        parent.alias("quoted"), sources.alias("sources")
    )
    previous = F.nullif(F.col("message_no") - 1, F.lit(0))
    found_by = F.when(F.isnotnull("quoted"), "quote").when(previous.isNotNull(), "turn")
    return (
        numbered.join(quote_links, _MESSAGE_KEY, "left")
        .withColumns({"reply_to": F.coalesce("quoted", previous), "found_by": found_by})
        .withColumn("sources", F.coalesce("sources", F.array()))
    )


def _find_quote_sources(messages: DataFrame) -> DataFrame:
    """Match quotes to earlier messages, and sum the `weight` per message, `level` and `source`."""
    passages = messages.select(*_MESSAGE_KEY, F.inline("passages"))
    join_keys = ["conv_id", "digest"]
    originals = (
        passages.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("message_no").alias("source"))
    )
    return (
        skew_aware_join(passages.filter("level > 0"), originals, join_keys, "inner")
        .filter("source < message_no")
        .groupBy(*_MESSAGE_KEY, "level", "source")
        .agg(F.sum("weight").alias("weight"))
    )


def _normalise(body: Column) -> Column:
    """Reduce a line to lowercase letters and digits, with a newline at each sentence boundary.

    Uses literal replacements where possible, because each regex match costs several times as much.
    """
    line = F.concat(F.replace(F.lower(body), F.lit("\t"), F.lit(" ")), F.lit(" "))
    for terminator in SENTENCE_TERMINATORS:
        line = F.replace(line, F.lit(f"{terminator} "), F.lit("\n"))
    return F.regexp_replace(F.replace(line, F.lit(" ")), NON_ALPHANUMERIC_PATTERN, "")


def _is_blank(line: Column) -> Column:
    return F.trim(line["body"]) == ""
