"""English and Russian stemming as column expressions.

Both algorithms only rewrite suffixes, so each rule is a regular expression anchored at the start
of the *reversed* word. Non-matching rules therefore fail fast, the text never leaves the JVM, and
stemming needs neither a shuffle nor a vocabulary table.

Every pattern below is written in reverse: first the suffix, then a lookahead that tests the stem.
"""

from collections.abc import Iterable, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    when,
)


def _suffix_pattern(suffixes: str | Iterable[str]) -> str:
    """Build a reversed pattern that matches the longest of ``suffixes``, which are given unreversed."""
    words = suffixes.split() if isinstance(suffixes, str) else suffixes
    return (
        "(?:"
        + "|".join(word[::-1] for word in sorted(words, key=len, reverse=True))
        + ")"
    )


# Suffix tables of Porter (1980), steps 2 to 4, with the later rules bli -> ble and logi -> log.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize"
)

# During stemming, a "y" that acts as a consonant is marked as "Y".
_V, _C = "[aeiouy]", "[^aeiouy]"
_HAS_VOWEL = f"(?=.*{_V})"
_MEASURE_OVER_0 = f"(?=.*{_C}{_V})"
_MEASURE_OVER_1 = f"(?=(?>.*?{_C}{_V}){{2}})"
_SHORT_STEM = f"[^aeiouywxY]{_V}{_C}+$"
_PARTICIPLE = f"(?!{_suffix_pattern('eed')}){_suffix_pattern('ed ing')}{_HAS_VOWEL}"
_DOUBLED_CONSONANT = r"(?:([^aeiouylsz])(?=\1)|Y(?=y))"


def _build_suffix_rules(suffixes: Mapping[str, str]) -> list[tuple[str, str]]:
    """Convert a suffix table into one (pattern, replacement) rule per distinct appended ending.

    Only a word's longest matching suffix applies. Rules that append letters come first, and their
    output ends in "e", so no word is rewritten twice by the same table.
    """
    patterns: dict[str, list[str]] = {}
    for suffix, replacement in suffixes.items():
        prefix = commonprefix([suffix, replacement])
        longer_suffixes = [
            other for other in suffixes if other != suffix and other.endswith(suffix)
        ]
        guard = f"(?!{_suffix_pattern(longer_suffixes)})" if longer_suffixes else ""
        removed, added = suffix.removeprefix(prefix), replacement.removeprefix(prefix)
        patterns.setdefault(added, []).append(
            f"{guard}{removed[::-1]}(?={prefix[::-1]}{_MEASURE_OVER_0})"
        )
    return [
        ("|".join(patterns[added]), added[::-1])
        for added in sorted(patterns, reverse=True)
    ]


_PORTER_RULES = [
    # Plurals: caresses -> caress, ponies -> poni, cats -> cat.
    (f"{_suffix_pattern('es')}(?=ss|i)|s(?!s)", ""),
    # Participles whose stem takes an "e": conflated -> conflate, filing -> file.
    (f"{_PARTICIPLE}(?={_suffix_pattern('at bl iz')}|{_SHORT_STEM})", "e"),
    # Other participles: agreed -> agree, motoring -> motor, hopping -> hop.
    (f"d(?=ee{_MEASURE_OVER_0})|{_PARTICIPLE}{_DOUBLED_CONSONANT}?", ""),
    # happy -> happi.
    (f"[yY]{_HAS_VOWEL}", "i"),
    *_build_suffix_rules(DOUBLE_SUFFIXES),
    *_build_suffix_rules(DERIVATIONAL_SUFFIXES),
    # adjustment -> adjust, adoption -> adopt.
    (
        f"(?>{_suffix_pattern(FINAL_SUFFIXES)}|{_suffix_pattern('ion')}(?=[st])){_MEASURE_OVER_1}",
        "",
    ),
    # probate -> probat, but rate is unchanged.
    (f"e{_MEASURE_OVER_0}(?!{_SHORT_STEM})", ""),
    # controll -> control, but roll is unchanged.
    (f"l(?=l){_MEASURE_OVER_1}", ""),
]

# Fast path: most names and many words have none of these suffixes and skip the rules entirely.
_ANY_SUFFIX = _suffix_pattern(
    [
        "s",
        "ed",
        "ing",
        "y",
        *DOUBLE_SUFFIXES,
        *DERIVATIONAL_SUFFIXES,
        *FINAL_SUFFIXES.split(),
        "ion",
        "e",
        "ll",
    ]
)


def _merge_removal_rules(rules: list[tuple[str, str]]) -> Iterable[tuple[str, str]]:
    """Merge consecutive removal-only rules into a single pattern that applies them in order."""
    for has_replacement, group in groupby(rules, key=lambda rule: bool(rule[1])):
        if has_replacement:
            yield from group
        else:
            yield "".join(f"(?:{pattern})?+" for pattern, _ in group), ""


def porter_stem(token: Column) -> Column:
    """Return the Porter stem of a lowercase token.

    Tokens shorter than three characters are unchanged. Characters outside a-z count as consonants.
    """
    reversed_token = reverse(regexp_replace(token, f"(^|{_V})y", "$1Y"))
    for pattern, replacement in _merge_removal_rules(_PORTER_RULES):
        reversed_token = regexp_replace(reversed_token, f"^(?:{pattern})", replacement)
    stem = replace(reverse(reversed_token), lit("Y"), lit("y"))
    is_stemmable = (length(token) > 2) & reverse(token).rlike(f"^{_ANY_SUFFIX}")
    return when(is_stemmable, stem).otherwise(token)


# Suffix classes of the Snowball Russian stemmer. In a class with two lists, suffixes in the
# first list match only after "а" or "я".
GERUND_SUFFIXES = ("в вши вшись", "ив ивши ившись ыв ывши ывшись")
REFLEXIVE_SUFFIXES = "ся сь"
ADJECTIVE_SUFFIXES = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_SUFFIXES = ("ем нн вш ющ щ", "ивш ывш ующ")
VERB_SUFFIXES = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю",
)
NOUN_SUFFIXES = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)
RUSSIAN_DERIVATIONAL_SUFFIXES = "ост ость"
SUPERLATIVE_SUFFIXES = "ейш ейше"

RUSSIAN_VOWELS = "аеиоуыэюя"
_AFTER_FIRST_VOWEL = f"(?=.*[{RUSSIAN_VOWELS}])"
_AFTER_TWO_SYLLABLES = f"(?=(?>.*?[^{RUSSIAN_VOWELS}][{RUSSIAN_VOWELS}]){{2}})"


def _russian_suffix_pattern(suffixes: str | tuple[str, str]) -> str:
    """Build a pattern for the longest suffix of a class that lies entirely after the word's first vowel."""
    restricted, unrestricted = ("", suffixes) if isinstance(suffixes, str) else suffixes
    guards = dict.fromkeys(restricted.split(), f"(?=[ая]{_AFTER_FIRST_VOWEL})")
    guards |= dict.fromkeys(unrestricted.split(), "")
    alternatives = (
        word[::-1] + guards[word] for word in sorted(guards, key=len, reverse=True)
    )
    return f"(?:(?:{'|'.join(alternatives)}){_AFTER_FIRST_VOWEL})"


_INFLECTION = (
    f"{_russian_suffix_pattern(GERUND_SUFFIXES)}|{_russian_suffix_pattern(REFLEXIVE_SUFFIXES)}?"
    f"(?:{_russian_suffix_pattern(ADJECTIVE_SUFFIXES)}{_russian_suffix_pattern(PARTICIPLE_SUFFIXES)}?"
    f"|{_russian_suffix_pattern(VERB_SUFFIXES)}|{_russian_suffix_pattern(NOUN_SUFFIXES)})?"
)
_DOUBLE_N = f"(?:н(?={_russian_suffix_pattern('н')}))"

# All four steps only remove letters, so a single pattern applies them in order.
_RUSSIAN_SUFFIX_PATTERN = (
    f"^(?:{_INFLECTION})"
    f"{_russian_suffix_pattern('и')}?"
    f"(?:{_suffix_pattern(RUSSIAN_DERIVATIONAL_SUFFIXES)}{_AFTER_TWO_SYLLABLES})?"
    f"(?:{_russian_suffix_pattern(SUPERLATIVE_SUFFIXES)}{_DOUBLE_N}?|{_DOUBLE_N}|{_russian_suffix_pattern('ь')})?"
)


def russian_stem(token: Column) -> Column:
    """Return the Snowball Russian stem of a lowercase token, normalizing "ё" to "е"."""
    reversed_token = reverse(replace(token, lit("ё"), lit("е")))
    stem = reverse(regexp_replace(reversed_token, _RUSSIAN_SUFFIX_PATTERN, ""))
    is_ascii = octet_length(token) == length(token)
    return when(is_ascii, token).otherwise(stem)


def strip_possessive(token: Column) -> Column:
    """Remove a trailing 's or ’s."""
    is_possessive = token.endswith("'s") | token.endswith("’s")
    return when(is_possessive, left(token, length(token) - 2)).otherwise(token)
