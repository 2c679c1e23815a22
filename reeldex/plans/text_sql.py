"""DuckDB reference queries for the plans in ``text``.

The stemmers here operate on unreversed words and follow their algorithm specifications step by step.
"""

from collections.abc import Iterable, Mapping, Sequence

from reeldex.functions import stemming
from reeldex.functions.analyzer import DEFAULT_STEPS, POSSESSIVE_FIRST_STEPS
from reeldex.plans.inputs_sql import TIMESTAMPED_FILMS, TITLE


def tokens(text: str) -> str:
    """Return SQL that splits a text expression into a list of tokens."""
    word_pattern = r"[\p{L}\p{N}_]+"
    return f"regexp_extract_all(coalesce({text}, ''), '{word_pattern}(?:[''’.]{word_pattern})*')"


def _regex_alternation(endings: str | Iterable[str]) -> str:
    return "|".join(endings.split() if isinstance(endings, str) else endings)


def _porter_measure(stem: str) -> str:
    return f"len(regexp_extract_all({stem}, '[aeiouy][^aeiouy]'))"


def _replace_longest_suffix(
    replacements: Mapping[str, str], measure_threshold: int, condition: str = "true"
) -> str:
    stem = f"regexp_replace(w, '({_regex_alternation(replacements)})$', '')"
    when_clauses = " ".join(
        f"WHEN '{suffix}' THEN '{replacement}'"
        for suffix, replacement in replacements.items()
    )
    new_suffix = f"CASE regexp_extract(w, '({_regex_alternation(replacements)})$') {when_clauses} ELSE '' END"
    return f"CASE WHEN {_porter_measure(stem)} > {measure_threshold} AND {condition} THEN {stem} || {new_suffix} ELSE w END"


_SHORT_SYLLABLE_PATTERN = "'[^aeiouy]+[aeiouy][^aeiouywxY]'"
_WITHOUT_ED_ING = "regexp_replace(w, '(ed|ing)$', '')"
_PORTER_STEPS = [
    r"regexp_replace(w, '(^|[aeiouy])y', '\1Y', 'g')",
    "CASE WHEN w SIMILAR TO '.*(sses|ies)' THEN w[:-3] WHEN w SIMILAR TO '.*[^s]s' THEN w[:-2] ELSE w END",
    f"""CASE WHEN w LIKE '%eed' THEN CASE WHEN {_porter_measure("w[:-4]")} > 0 THEN w[:-2] ELSE w END
        WHEN NOT w SIMILAR TO '.*[aeiouy].*(ed|ing)' THEN w
        WHEN {_WITHOUT_ED_ING} SIMILAR TO '.*(at|bl|iz)' OR {_WITHOUT_ED_ING} SIMILAR TO {_SHORT_SYLLABLE_PATTERN} THEN {_WITHOUT_ED_ING} || 'e'
        WHEN lower(({_WITHOUT_ED_ING})[-1]) = ({_WITHOUT_ED_ING})[-2] AND {_WITHOUT_ED_ING} SIMILAR TO '.*[^aeiouylsz]' THEN ({_WITHOUT_ED_ING})[:-2]
        ELSE {_WITHOUT_ED_ING} END""",
    "CASE WHEN w SIMILAR TO '.*[aeiouy].*[yY]' THEN w[:-2] || 'i' ELSE w END",
    _replace_longest_suffix(stemming.DOUBLE_SUFFIXES, 0),
    _replace_longest_suffix(stemming.DERIVATIONAL_SUFFIXES, 0),
    _replace_longest_suffix(
        dict.fromkeys([*stemming.FINAL_SUFFIXES.split(), "ion"], ""),
        1,
        "NOT w SIMILAR TO '.*[^st]ion'",
    ),
    _replace_longest_suffix(
        {"e": ""}, 0, f"NOT w[:-2] SIMILAR TO {_SHORT_SYLLABLE_PATTERN}"
    ),
    f"CASE WHEN w LIKE '%ll' AND {_porter_measure('w')} > 1 THEN w[:-2] ELSE w END",
    "CASE WHEN length(kept) < 3 THEN kept ELSE replace(w, 'Y', 'y') END",
]


def _strip_longest_suffix(endings: str | tuple[str, str], word: str = "w") -> str:
    """Return SQL that strips the longest matching ending of a Russian suffix class."""
    if isinstance(endings, str):
        return f"regexp_replace({word}, '({_regex_alternation(endings)})$', '')"
    conditional, unconditional = map(_regex_alternation, endings)
    return (
        rf"regexp_replace({word}, '(?:([ая])(?:{conditional})|{unconditional})$', '\1')"
    )


_V = f"[{stemming.RUSSIAN_VOWELS}]"
_C = f"[^{stemming.RUSSIAN_VOWELS}]"
_RUSSIAN_PREFIX = f"regexp_extract(replace(kept, 'ё', 'е'), '^{_C}*{_V}?')"
_WITHOUT_REFLEXIVE = _strip_longest_suffix(stemming.REFLEXIVE_SUFFIXES)
_RUSSIAN_STEM_STEPS = [
    f"replace(w, 'ё', 'е')[length({_RUSSIAN_PREFIX}) + 1:]",
    f"""CASE WHEN {_strip_longest_suffix(stemming.GERUND_SUFFIXES)} <> w THEN {_strip_longest_suffix(stemming.GERUND_SUFFIXES)}
        WHEN {_strip_longest_suffix(stemming.ADJECTIVE_SUFFIXES, _WITHOUT_REFLEXIVE)} <> {_WITHOUT_REFLEXIVE}
            THEN {_strip_longest_suffix(stemming.PARTICIPLE_SUFFIXES, _strip_longest_suffix(stemming.ADJECTIVE_SUFFIXES, _WITHOUT_REFLEXIVE))}
        WHEN {_strip_longest_suffix(stemming.VERB_SUFFIXES, _WITHOUT_REFLEXIVE)} <> {_WITHOUT_REFLEXIVE} THEN {_strip_longest_suffix(stemming.VERB_SUFFIXES, _WITHOUT_REFLEXIVE)}
        ELSE {_strip_longest_suffix(stemming.NOUN_SUFFIXES, _WITHOUT_REFLEXIVE)} END""",
    _strip_longest_suffix("и"),
    f"""CASE WHEN ({_RUSSIAN_PREFIX} || {_strip_longest_suffix(stemming.RUSSIAN_DERIVATIONAL_SUFFIXES)}) SIMILAR TO '.*{_V}{_C}.*{_V}{_C}.*'
        THEN {_strip_longest_suffix(stemming.RUSSIAN_DERIVATIONAL_SUFFIXES)} ELSE w END""",
    f"""CASE WHEN w LIKE '%ь' THEN w[:-2]
        ELSE regexp_replace({_strip_longest_suffix(stemming.SUPERLATIVE_SUFFIXES)}, 'нн$', 'н') END""",
    f"{_RUSSIAN_PREFIX} || w",
]


def _null_if_stop_word(language: str) -> str:
    return f"CASE WHEN w NOT IN (SELECT word FROM stop_word WHERE lang = '{language}') THEN w END"


# A step's expressions are applied to the word column "w" in order; "kept" holds the step's input.
_ANALYZER_STEP_SQL = {
    "lowercase": ["lower(w)"],
    "english_stop": [_null_if_stop_word("english")],
    "english_stem": _PORTER_STEPS,
    "possessive": ["regexp_replace(w, '[''’]s$', '')"],
    "russian_stop": [_null_if_stop_word("russian")],
    "russian_stem": _RUSSIAN_STEM_STEPS,
}


def analyze_sql(relation: str, steps: Sequence[str] = DEFAULT_STEPS) -> str:
    """Return SQL that explodes ``text`` into one row per token, with its position (``place``) and ``term``.

    ``term`` is null for dropped tokens. ``arriving`` is the input to the last step.
    """
    words = "(SELECT DISTINCT token, token AS kept, token AS w FROM placed)"
    for step in steps:
        words = f"(SELECT token, w AS kept, w FROM {words})"
        for expr in _ANALYZER_STEP_SQL[step]:
            words = f"(SELECT token, kept, {expr} AS w FROM {words})"
    return f"""(
    WITH placed AS (
        SELECT * EXCLUDE (text, listed), unnest(listed) AS token, generate_subscripts(listed, 1) AS place
        FROM (SELECT *, {tokens("text")} AS listed FROM {relation})),
    words AS MATERIALIZED {words}
    SELECT placed.* EXCLUDE (token), kept AS arriving, w AS term FROM placed JOIN words USING (token))"""


def within_edit_distance_sql(pairs: str) -> str:
    """Return SQL for the term pairs ``a, b`` within ``budget`` edits, with their edit ``distance``.

    A recursive CTE explores all alignments, advancing by one character or transposition at a time.
    """
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT a, b, budget, 0 AS i, 0 AS j, 0 AS cost FROM {pairs}
        WHERE abs(length(a) - length(b)) <= budget AND length(translate(a, b, '')) <= budget
        UNION
        SELECT a, b, budget, i + di, j + dj,
            cost + (NOT (di = 1 AND dj = 1 AND a[i + 1] = b[j + 1]))::INTEGER AS spent
        FROM walk, (VALUES (1, 1), (1, 0), (0, 1), (2, 2)) move(di, dj)
        WHERE i + di <= length(a) AND j + dj <= length(b) AND spent <= budget
            AND (di < 2 OR (a[i + 1] = b[j + 2] AND a[i + 2] = b[j + 1])))
    SELECT a, b, min(cost) AS distance FROM walk WHERE i = length(a) AND j = length(b) GROUP BY a, b)"""


def prose_fields_sql(films: str, extra_columns: str = "") -> str:
    """Return SQL that unpivots film titles and descriptions into ``id, field, text`` rows."""
    return f"""(
    SELECT id, unnest(['title', 'description']) AS field, unnest([{TITLE}, description]) AS text, {extra_columns}
    FROM {films})"""


def _analyze_through_step(step: str, steps: Sequence[str] = DEFAULT_STEPS) -> str:
    return analyze_sql(
        prose_fields_sql(TIMESTAMPED_FILMS), steps[: steps.index(step) + 1]
    )


def _step_changes_sql(step: str, steps: Sequence[str] = DEFAULT_STEPS) -> str:
    return f"""
    SELECT arriving AS token, count(*) AS occurrences, term AS result FROM {_analyze_through_step(step, steps)}
    WHERE arriving IS DISTINCT FROM term GROUP BY ALL"""


PROSE_TERMS = f"(SELECT * FROM {analyze_sql(prose_fields_sql(TIMESTAMPED_FILMS))} WHERE term IS NOT NULL)"

ANALYZE_TEXT = f"""
SELECT id, coalesce(list(term ORDER BY place) FILTER (field = 'title'), []) AS title_terms,
    coalesce(list(term ORDER BY place) FILTER (field = 'description'), []) AS description_terms
FROM {TIMESTAMPED_FILMS} LEFT JOIN {PROSE_TERMS} USING (id) GROUP BY id"""

_TOKEN_COLUMNS = "id, field, place::INTEGER AS position, term AS token"
TOKENS_AS_WRITTEN = f"SELECT {_TOKEN_COLUMNS} FROM {analyze_sql(prose_fields_sql(TIMESTAMPED_FILMS), steps=())}"
TOKENIZE_TEXT = f"SELECT {_TOKEN_COLUMNS} FROM {_analyze_through_step('lowercase')}"

LOWERCASED_TOKENS = _step_changes_sql("lowercase")
DROPPED_ENGLISH_TOKENS = _step_changes_sql("english_stop")
STEMMED_ENGLISH_TOKENS = _step_changes_sql("english_stem")
STRIPPED_POSSESSIVES = _step_changes_sql("possessive", POSSESSIVE_FIRST_STEPS)
DROPPED_RUSSIAN_TOKENS = _step_changes_sql("russian_stop")
STEMMED_RUSSIAN_TOKENS = _step_changes_sql("russian_stem")

STOP_WORD_COUNTS = f"""
SELECT lang, word, count(id) AS dropped, count(DISTINCT id) AS documents
FROM (SELECT DISTINCT * FROM stop_word) LEFT JOIN (
    SELECT id, 'english' AS lang, term AS word FROM {_analyze_through_step("lowercase")}
    UNION ALL
    SELECT id, 'russian', term FROM {_analyze_through_step("possessive")}) USING (lang, word)
GROUP BY lang, word"""


def _stem_vocabulary_sql(
    steps: Sequence[str], script_pattern: str, language: str
) -> str:
    token_counts = f"""(
        SELECT token AS text, token AS word, count(*) AS occurrences FROM ({TOKENIZE_TEXT})
        WHERE token SIMILAR TO '{script_pattern}'
            AND token NOT IN (SELECT word FROM stop_word WHERE lang = '{language}')
        GROUP BY token)"""
    return f"SELECT word AS token, term AS stem, occurrences FROM {analyze_sql(token_counts, steps)}"


STEM_ENGLISH_VOCABULARY = _stem_vocabulary_sql(
    ["english_stem", "possessive"], ".*[a-z].*", "english"
)
STEM_RUSSIAN_VOCABULARY = _stem_vocabulary_sql(["russian_stem"], "[а-яё]+", "russian")

_TYPO_CANDIDATE_PAIRS = """(
    SELECT x.term AS a, y.term AS b, 1 AS budget
    FROM vocabulary x JOIN vocabulary y ON y.df >= 10 * x.df WHERE length(x.term) >= 3)"""

MISSPELLED_TERMS = f"""
WITH vocabulary AS MATERIALIZED (
    SELECT term, count(DISTINCT id) AS df FROM {PROSE_TERMS} WHERE field = 'description' GROUP BY term)
SELECT x.term, x.df, y.term AS suggestion, y.df AS suggestion_df
FROM {within_edit_distance_sql(_TYPO_CANDIDATE_PAIRS)} JOIN vocabulary x ON x.term = a JOIN vocabulary y ON y.term = b
QUALIFY row_number() OVER (PARTITION BY x.term ORDER BY y.df DESC, y.term) = 1"""
