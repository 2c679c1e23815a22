"""Tests for tokenization, stemming and edit distance against published examples and reference implementations."""

import itertools
import random
import time

import pytest
from pyspark.sql.functions import col, size

from reeldex.functions import stemming
from reeldex.functions.analyzer import POSSESSIVE_FIRST_STEPS, Analyzer, term_counts
from reeldex.functions.edit_distance import (
    edit_distance,
    indexed_term_keys,
    one_edit_keys,
    query_term_keys,
)
from reeldex.operators.segments import segment_words
from reeldex.plans import inputs, text, text_sql
from reeldex.schema import PROSE_FIELDS
from reeldex.sources.tables import read_analyzer
from tests.brute_force import alignment_distance
from tests.small_catalog import film
from tests.support import (
    assert_same_rows,
    by_id,
    make_df,
    collect_dicts,
    run_sql,
    write_tables,
)

# Words from the descriptions of the two algorithms, each followed by its final stem.
ENGLISH_STEMS = """
    caresses caress  ponies poni  ties ti  caress caress  cats cat  feed feed  agreed agre  bled bled
    plastered plaster  motoring motor  sing sing  conflated conflat  troubled troubl  sized size
    hopping hop  tanned tan  falling fall  hissing hiss  fizzed fizz  failing fail  filing file
    happy happi  sky sky  relational relat  conditional condit  rational ration  valenci valenc
    hesitanci hesit  digitizer digit  conformabli conform  radicalli radic  differentli differ
    vileli vile  analogousli analog  vietnamization vietnam  predication predic  operator oper
    feudalism feudal  decisiveness decis  hopefulness hope  callousness callous  formaliti formal
    sensitiviti sensit  sensibiliti sensibl  triplicate triplic  formative form  formalize formal
    electriciti electr  electrical electr  goodness good  revival reviv  allowance allow
    inference infer  airliner airlin  gyroscopic gyroscop  adjustable adjust  defensible defens
    irritant irrit  replacement replac  adjustment adjust  dependent depend  adoption adopt
    homologou homolog  communism commun  activate activ  angulariti angular  homologous homolog
    effective effect  bowdlerize bowdler  probate probat  rate rate  cease ceas  controll control
    roll roll  generalizations gener  oscillators oscil  possibly possibl  ecology ecolog
    agreement agreement  opinion opinion  saying sai  is is
"""
RUSSIAN_STEMS = """
    книги книг  фильмы фильм  тёмный темн  темная темн  вагоне вагон  важнейшие важн  важности важност
    важную важн  валялся валя  валяются валя  вами вам  ванной ван  павловной павловн  павшая павш
    падает пада  падать пада  падение паден  падёт падет  падучая падуч  пакостей пакост  палатах палат
    пальцами пальц  возможность возможн  сделавшись сдела  длинный длин  я я
"""


def apply_column_function(spark, function, values) -> dict:
    df = make_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize(
    ("stemmer", "examples"),
    [(stemming.porter_stem, ENGLISH_STEMS), (stemming.russian_stem, RUSSIAN_STEMS)],
    ids=["english", "russian"],
)
def test_stems_match_published_examples(spark, stemmer, examples):
    expected = dict(itertools.batched(examples.split(), 2))
    assert apply_column_function(spark, stemmer, expected) == expected


def test_dataframe_and_sql_stemmers_match_on_chained_suffixes(spark, tmp_path):
    rng = random.Random(5)
    english_suffixes = [
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVATIONAL_SUFFIXES,
        *stemming.FINAL_SUFFIXES.split(),
    ]
    english_suffixes += (
        "s es ies sses ed eed ing y e l ll ion sion at bl iz 's".split() * 3
    )
    russian_suffixes = [
        *stemming.GERUND_SUFFIXES,
        *stemming.PARTICIPLE_SUFFIXES,
        *stemming.VERB_SUFFIXES,
        stemming.ADJECTIVE_SUFFIXES,
    ]
    russian_suffixes += [
        stemming.NOUN_SUFFIXES,
        *[
            stemming.REFLEXIVE_SUFFIXES,
            stemming.RUSSIAN_DERIVATIONAL_SUFFIXES,
            stemming.SUPERLATIVE_SUFFIXES,
        ]
        * 8,
    ]
    languages = [
        ("aeoyybtlswxz1é", english_suffixes),
        ("аяиоёнтлсь", " ".join(russian_suffixes).split()),
    ]

    def generate_word(alphabet: str, suffixes: list[str]) -> str:
        stem = rng.choices(alphabet, k=rng.randrange(6))
        return "".join(stem + rng.choices(suffixes, k=rng.randrange(4)))

    words = [generate_word(*language) for language in languages * 20_000]
    data_dir = write_tables(
        tmp_path, film_work=[film("f", "2024-01-01", None, " ".join(words))]
    )
    for plan, sql in [
        (text.stem_english_vocabulary, text_sql.STEM_ENGLISH_VOCABULARY),
        (text.stem_russian_vocabulary, text_sql.STEM_RUSSIAN_VOCABULARY),
    ]:
        assert_same_rows(collect_dicts(plan(spark, data_dir)), run_sql(sql, data_dir))


def test_analyzer_applies_steps_in_order(spark):
    analyzer = Analyzer(("the", "it"), ("и",))
    expected = {
        "The camping trips": ["camp", "trip"],
        "Книги и фильмы": ["книг", "фильм"],
        "camp's it's": ["camp'", "it'"],
        "N/A 3.14 1,000 don't..stop": ["n", "a", "3.14", "1", "000", "don't", "stop"],
        "İx ΟΔΟΣ": ["i̇x", "οδος"],
        "?!": [],
        None: [],
    }
    assert apply_column_function(spark, analyzer.terms, expected) == expected
    reordered = analyzer.with_steps(POSSESSIVE_FIRST_STEPS)
    assert apply_column_function(spark, reordered.terms, ["camp's it’s"]) == {
        "camp's it’s": ["camp", "it"]
    }
    with pytest.raises(ValueError, match="soundex"):
        analyzer.with_steps(("soundex",))


def test_analyzer_does_not_truncate_long_text(spark):
    long_text = " ".join(f"w{i % 50_000}" for i in range(200_000)) + " ending"
    counts = dict(
        apply_column_function(
            spark, lambda value: term_counts(Analyzer().terms(value)), [long_text]
        )[long_text]
    )
    assert (len(counts), counts["w49999"], counts["end"]) == (50_001, 4, 1)


def generate_all_words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(word)
        for length in range(max_length + 1)
        for word in itertools.product(alphabet, repeat=length)
    ]


def test_edit_distance_matches_reference_implementation(spark):
    words = generate_all_words("abя", 4) + ["𝒜bab", "b𝒜ba", "abяabя", "baяaяb"]
    pairs = make_df(
        spark, itertools.product(words, words), "a string, b string"
    ).repartition(8)
    for a, b, distance in pairs.withColumn(
        "distance", edit_distance(pairs.a, pairs.b)
    ).collect():
        true_distance = alignment_distance(a, b)
        assert distance == (true_distance if true_distance <= 2 else None), (a, b)


def test_terms_share_a_key_iff_edit_distance_is_one(spark):
    keys = {
        word: set(word_keys)
        for word, word_keys in apply_column_function(
            spark, one_edit_keys, generate_all_words("ab𝒜", 4)
        ).items()
    }
    for a, b in itertools.combinations(keys, 2):
        assert bool(keys[a] & keys[b]) == (alignment_distance(a, b) == 1), (a, b)


def test_one_edit_keys_handle_block_boundaries_in_long_terms(spark):
    base = "".join(random.Random(0).choices("abc𝒜\n", k=128))
    words = {base, base + "x"}
    for pos in (0, 62, 63, 64, 126):
        head, tail = base[:pos], base[pos:]
        words |= {
            head + rest
            for rest in (tail[1:], "x" + tail, "x" + tail[1:], tail[1::-1] + tail[2:])
        }
    keys = {
        word: set(word_keys)
        for word, word_keys in apply_column_function(
            spark, one_edit_keys, sorted(words)
        ).items()
    }
    for a, b in itertools.combinations(keys, 2):
        assert bool(keys[a] & keys[b]) == (alignment_distance(a, b) == 1), (a, b)


def test_one_edit_keys_take_linear_time_on_long_names(spark):
    names = make_df(spark, [("яб" * 20_000,)], "name string")
    key_counts = names.select(size(one_edit_keys(col("name"))))
    start_time = time.perf_counter()
    assert key_counts.first()[0] == 120_000
    assert time.perf_counter() - start_time < 10


def test_large_stop_word_list_is_not_truncated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stop_word=[(f"w{i}", "english") for i in range(20_001)]
    )
    terms = apply_column_function(
        spark, read_analyzer(spark, data_dir).terms, ["w0 w9999 w20000 w20001"]
    )
    assert list(terms.values()) == [["w20001"]]


def test_jvm_and_python_segmentation_match_on_plain_text(spark):
    rng = random.Random(0)
    plain_texts = [
        "".join(rng.choices("aZяé19__:.,;'’\" -«…#\n", k=14)) for _ in range(3000)
    ]
    # A trailing inverted question mark adds no token but forces the text onto the Python code path.
    rows = [
        (value, field, value + suffix)
        for value in plain_texts
        for field, suffix in (("jvm", ""), ("python", "¿"))
    ]
    segments = segment_words(
        make_df(spark, rows, "id string, field string, text string")
    ).collect()
    jvm_segments = sorted((row.id, *row[2:]) for row in segments if row.field == "jvm")
    assert jvm_segments and jvm_segments == sorted(
        (row.id, *row[2:]) for row in segments if row.field == "python"
    )


def test_lookup_keys_match_all_terms_within_max_edit_distance(spark):
    rng = random.Random(3)
    alphabet = "abcdefghijя𝒜"

    def apply_random_edit(word: str) -> str:
        pos = rng.randrange(len(word))
        head = word[:pos]
        tail = word[pos:]
        letter = rng.choice(alphabet)
        transposed = tail[1::-1] + tail[2:]
        return head + rng.choice(
            [tail[1:], letter + tail, tail + letter, letter + tail[1:], transposed]
        )

    queries = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(3, 20), 300] * 150
    ]
    pairs = [
        (
            query,
            (
                apply_random_edit(query)
                if len(query) < 6
                else apply_random_edit(apply_random_edit(query))
            ),
        )
        for query in queries
    ]
    query_keys = apply_column_function(spark, query_term_keys, queries)
    index_keys = apply_column_function(
        spark, indexed_term_keys, [term for _, term in pairs]
    )
    for query, term in pairs:
        assert (
            set(query_keys[query]) & set(index_keys[term])
            or alignment_distance(query, term) > 2
        ), (query, term)


def test_unicode_word_boundaries(spark):
    family_emoji = "👩‍👩‍👧"
    expected = {
        "can't stop—e.g. 1,000.5; 3:4": ["can't", "stop", "e.g", "1,000.5", "3", "4"],
        "café No.7 S02E05 a_b ___ _x": ["café", "No", "7", "S02E05", "a_b", "_x"],
        "夜の港 カタカナx 한국어 ภาษาไทย": [
            "夜",
            "の",
            "港",
            "カタカナ",
            "x",
            "한국어",
            "ภาษาไทย",
        ],
        f"🎬👍🏽{family_emoji}🇩🇪🇫🇷 #️⃣": ["🎬", "👍🏽", family_emoji, "🇩🇪", "🇫🇷", "#️⃣"],
        "צה\"ל ג' ": ['צה"ל', "ג'"],
        "x" * 300: ["x" * 255, "x" * 45],
    }
    rows = [(value, "title", value) for value in [*expected, None]]
    texts = make_df(spark, rows, "id string, field string, text string")
    segments = segment_words(texts).orderBy("position").collect()
    assert {
        value: [row.token for row in segments if row.id == value] for value in expected
    } == expected
    expected_types = {
        "S02E05": "word",
        "1,000.5": "number",
        "カタカナ": "katakana",
        "한국어": "hangul",
        "の": "hiragana",
        "夜": "ideograph",
        "ภาษาไทย": "southeast_asian",
        family_emoji: "emoji",
    }
    assert {
        row.token: row.token_type for row in segments if row.token in expected_types
    } == expected_types


def test_segment_offsets_match_tokens_and_cover_all_alphanumerics(spark, odd_dir):
    documents = by_id(inputs.load_base_documents(spark, odd_dir))
    remaining_chars = {
        (key, field): list(row[field])
        for key, row in documents.items()
        for field in PROSE_FIELDS
    }
    for row in text.unicode_word_segments(spark, odd_dir).collect():
        characters = remaining_chars[row.id, row.field]
        assert "".join(characters[row.start_offset : row.end_offset]) == row.token
        characters[row.start_offset : row.end_offset] = " " * len(row.token)
    assert not any(
        character.isalnum()
        for characters in remaining_chars.values()
        for character in characters
    )
