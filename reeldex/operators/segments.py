"""Word segmentation following Unicode Standard Annex 29, like a search engine's standard tokenizer.

The analysis chain uses a simpler pattern that runs in the JVM. This tokenizer also keeps combining marks
and grouped numbers together, splits ideographs and detects emoji. It needs the Word_Break property,
which Java's regular expressions lack. Plain Latin and Cyrillic text is still tokenized in the JVM, as its
few character classes can be listed explicitly; other text uses ``mapInArrow`` and the ``regex`` package.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Longer segments are split into tokens of at most this many characters.
MAX_TOKEN_LENGTH = 255

SEGMENT_SCHEMA = (
    "id string, field string, position int, token string, token_type string, "
    "start_offset int, end_offset int"
)

# Combining marks, format characters and joiners attach to the preceding character (rule WB4).
_IGNORABLE_CHARS = r"[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*"


def _word_break_pattern(*classes: str) -> str:
    return (
        "(?:["
        + "".join(rf"\p{{WB={name}}}" for name in classes)
        + f"]{_IGNORABLE_CHARS})"
    )


_LETTER = _word_break_pattern("ALetter", "Hebrew_Letter")
_HEBREW = _word_break_pattern("Hebrew_Letter")
_DIGIT = _word_break_pattern("Numeric")
_CONNECTOR = _word_break_pattern("ExtendNumLet")

# Do not break within alphanumeric runs, or at one punctuation mark between two letters or two digits (WB5 to WB12).
_ALPHANUMERIC_RUN = (
    f"(?:{_HEBREW}{_word_break_pattern('Double_Quote')}(?={_HEBREW})"
    f"|{_LETTER}(?:{_word_break_pattern('MidLetter', 'MidNumLet', 'Single_Quote')}(?={_LETTER}))?"
    f"|{_DIGIT}(?:{_word_break_pattern('MidNum', 'MidNumLet', 'Single_Quote')}(?={_DIGIT}))?)++"
    f"|{_word_break_pattern('Katakana')}++"
)
# Underscores join such runs (WB13a, WB13b), and a Hebrew word may end in a quote (WB7a).
_WORD = (
    f"{_CONNECTOR}*+(?:{_ALPHANUMERIC_RUN})(?:{_CONNECTOR}++(?:{_ALPHANUMERIC_RUN})?)*+"
    f"(?:(?<={_HEBREW}){_word_break_pattern('Single_Quote')})?"
)
_PICTOGRAPH = rf"[\p{{Extended_Pictographic}}\p{{Emoji_Modifier}}]{_IGNORABLE_CHARS}"
_EMOJI = (
    r"[0-9#*]\N{VARIATION SELECTOR-16}?\N{COMBINING ENCLOSING KEYCAP}(?![\p{L}\p{N}])"
    f"|{_word_break_pattern('Regional_Indicator')}{{2}}"
    rf"|{_PICTOGRAPH}(?:(?<=\N{{ZERO WIDTH JOINER}}){_PICTOGRAPH})*"
)
_SEGMENT = (
    f"(?P<emoji>{_EMOJI})|(?P<word>{_WORD})"
    rf"|(?P<southeast_asian>(?:\p{{Line_Break=Complex_Context}}{_IGNORABLE_CHARS})+)"
    rf"|(?P<ideograph>\p{{Script=Han}}{_IGNORABLE_CHARS})"
    rf"|(?P<hiragana>\p{{Script=Hiragana}}{_IGNORABLE_CHARS})"
    f"|{_CONNECTOR}+(*SKIP)(*FAIL)"
)
# The first of these patterns to match the whole word determines its token type.
_WORD_TYPES = {
    "katakana": f"{_word_break_pattern('Katakana')}+",
    "hangul": rf"(?:\p{{Script=Hangul}}{_IGNORABLE_CHARS})+",
    "number": r"[^\p{WB=ALetter}\p{WB=Hebrew_Letter}\p{WB=Katakana}]+",
}

# JVM fast path: the same rules for short texts limited to these characters, which need no special handling.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"
_PLAIN_TEXT = rf"\A[{_PLAIN_LETTERS}\t-\r -~«»–—’“”…]{{0,2000}}\z"
_PLAIN_WORD = (
    f"_*+[{_PLAIN_LETTERS}0-9](?:[{_PLAIN_LETTERS}0-9_]++"
    f"|(?<=[{_PLAIN_LETTERS}])[:.'’](?=[{_PLAIN_LETTERS}])|(?<=[0-9])[,;.'’](?=[0-9]))*+"
)
_TOKENS_PER_BATCH = 20_000


def segment_words(texts: DataFrame) -> DataFrame:
    """Tokenize ``id, field, text`` rows into one row per token, with schema ``SEGMENT_SCHEMA``.

    Case is preserved. ``position`` is 1-based; offsets are 0-based and measured in code points.
    ``token_type`` is word, number, katakana, hangul, hiragana, ideograph, southeast_asian or emoji.
    """
    text = col("text")
    is_plain = text.rlike(_PLAIN_TEXT) & ~text.rlike(
        rf"(?<!\S)\S{{{MAX_TOKEN_LENGTH + 1}}}"
    )
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))
    unicode_texts = texts.where(~is_plain).select("id", "field", "text")
    unicode_tokens = unicode_texts.mapInArrow(
        lambda batches: _tokenize_unicode_batches(batches, schema), SEGMENT_SCHEMA
    )
    return _tokenize_plain_text(texts.where(is_plain)).union(unicode_tokens)


def _tokenize_plain_text(texts: DataFrame) -> DataFrame:
    def append_end_offset(offsets: Column, span: Column) -> Column:
        return array_append(
            offsets, zeroifnull(try_element_at(offsets, lit(-1))) + length(span)
        )

    # Each span is a word plus the separator before it, so the running sum of span lengths gives the end offsets.
    spans, words = (
        regexp_extract_all("text", lit(rf"(?s)\G.*?({_PLAIN_WORD})"), n) for n in (0, 1)
    )
    end_offsets = aggregate(spans, array().cast("array<int>"), append_end_offset)
    exploded = posexplode(
        arrays_zip(words.alias("token"), end_offsets.alias("end"))
    ).alias("place", "found")
    token = col("found.token")
    end = col("found.end")
    token_type = when(token.rlike(f"[{_PLAIN_LETTERS}]"), "word").otherwise("number")
    segments = texts.select("id", "field", exploded).select(
        "id", "field", col("place") + 1, token, token_type, end - length(token), end
    )
    return segments.toDF(*StructType.fromDDL(SEGMENT_SCHEMA).names)


def _tokenize_unicode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segment_regex = regex.compile(_SEGMENT)
    word_type_regex = regex.compile(
        "|".join(f"(?P<{name}>{pattern})" for name, pattern in _WORD_TYPES.items())
    )

    def tokenize(text: str) -> Iterator[tuple[str, str, int, int]]:
        for match in segment_regex.finditer(text):
            type_match = match.lastgroup == "word" and word_type_regex.fullmatch(
                match[0]
            )
            for start in range(*match.span(), MAX_TOKEN_LENGTH):
                end = min(start + MAX_TOKEN_LENGTH, match.end())
                yield text[start:end], (type_match or match).lastgroup, start, end

    for batch in batches:
        token_rows = (
            (row_index, position, *token)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for position, token in enumerate(tokenize(text), start=1)
        )
        for chunk in batched(token_rows, _TOKENS_PER_BATCH):
            row_indices, *token_columns = zip(*chunk)
            key_columns = batch.select(["id", "field"]).take(list(row_indices)).columns
            yield pa.record_batch([*key_columns, *token_columns], schema=schema)
