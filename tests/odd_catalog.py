"""A small catalogue in which nearly every row is an edge case.

All data is synthetic, including the names and the deliberately malformed JSON. Values are
sampled from short lists, so ties, duplicates and orphaned foreign keys are common.
"""

import json
import random
from datetime import timedelta
from typing import Any

from reeldex.schema import INDEXED_FIELDS, NESTED_FIELDS, ROOT_FIELDS
from reeldex.search import requests
from tests.support import at

WORDS = (
    "camp Camp camps camping CAMP's cmap champ damp cap the The a of it's box’s ox storm storms strom "
    "N/A n 3.14 1,000 don't snake_case relational possibly ecology skies yyy sayyed café 𝒜rai 夜の港 🎬 "
    "книги Книга фильмы и ещё еще тёмный темная лагерь лагреь и's internationalization "
    "internationalisation intrenationalizatoin"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "Untitled",
    "the of a",
    'a "quote" \\ and\nbreak\r\t ',
    "x" * 300,
]
NAMES = [
    *(
        None,
        "",
        " ",
        "N/A",
        "Dravo Camp",
        "Dravo Camp",
        " DRAVO  camp ",
        "Darvo Camp",
        "Dravo Stone",
    ),
    *(
        "Ann Camp",
        "Ann Cmap",
        "Anne Cmap",
        "Änn Camp",
        "Al",
        "Ali",
        "Ala",
        "Ay",
        "Тася Лесная",
        "O'Neil",
    ),
]
ROLES = [
    *["actor"] * 6,
    "director",
    "director",
    "writer",
    "writer",
    "Actor",
    "actor ",
    "producer",
    "",
    None,
]
RATINGS = [None, 0.0, 8.6, 8.6, 10.0, 10.5, -1.0, 5.5, float("nan"), float("inf")]
GENRES = [
    "Drama",
    "Drama",
    "drama",
    "Comedy ",
    "Camp",
    "N/A",
    "",
    None,
    "Сказка",
    "Ｚ",
    "𝒜",
]

FILM_TIMES = [
    None,
    at("1969-12-31T23:59:59.5"),
    at("2023-12-31T23:59:59.999999"),
    *[at("2024-01-01")] * 2,
    at("2024-01-01T00:00:00.000001"),
    *[at("2024-03-31T02:30:00")] * 4,
    at("2024-06-30T23:59:00"),
]
ARRIVALS = [
    at(f"2024-07-{day}T{time}")
    for day in ("01", "02", "05")
    for time in (
        "00:00:00",
        "00:00:59.999999",
        "00:01:00",
        "12:30:00",
        "23:59:59.999999",
    )
]
LAGS = [
    timedelta(seconds=seconds)
    for seconds in (-5, 0, 0, 60, 60.000001, 1800, 3660, 86400, 4e7)
]

CURSORS = [
    *(
        None,
        "",
        "junk",
        "2021",
        "2024-05",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01Z",
        "0000-01-01",
    ),
    *(
        "2023-02-29",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01T00:00",
        "٢٠٢٤-01-01",
    ),
    *(
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00+24:00",
        "2024-01-01",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "2023-12-31 23:59:59.999999",
        "2024-01-01T03:00:00+03:00",
        "2024-03-31T02:30:00Z",
    ),
    *(
        "2023-12-31T23:30:00-00:30",
        "2024-01-01T23:00:00+23:00",
        "9999-12-31T23:59:59.9",
    ),
]

_ACTOR = '{"id": "p", "name": "Ann", "role": "actor"}'
PERSON_JSON = [
    *(
        None,
        "",
        "[]",
        " [ ] ",
        "[",
        "null",
        "0",
        "{}",
        '"[]"',
        "[] []",
        "[],[]",
        "[]]",
        "['a']",
    ),
    f"[{_ACTOR}, {_ACTOR}]",
    f'[5, null, [], "x", {json.dumps(_ACTOR)}, [{_ACTOR}], true, {_ACTOR}]',
    '[{"id": 7, "name": "Ann", "role": "actor"}, {"id": "", "name": "", "role": "writer", "x": [1]}]',
    '[{}, {"id": "p", "name": null, "role": "actor"}, {"ID": "p", "name": "A", "role": "actor"}]',
    '[{"id": "z", "name": "\\u0410 \\"q\\"", "role": "director"}, {"id": "a", "name": "B", "role": "Actor"}]',
]
EXTRACT_RATINGS = [
    *(None, "", "7", "-0.5", "007.50", "7", "8.1", "9"),
    *("7.", ".5", "+1", "1e3", " 7", "7\n", "NaN"),
]

BODIES = [
    *(
        None,
        "",
        "{",
        "[]",
        "[{}]",
        "null",
        '"{}"',
        "{} {}",
        "{},{}",
        "{}]",
        "{}}",
        "{'id': 'a'}",
    ),
    *("{}", " {} ", '{"year": null}', '{"Title": "x"}'),
    *('{"year": 1, "title": 5}', '{"title": 5}', '{"title": {"en": "x"}}'),
    *(
        '{"imdb_rating": "7.5"}',
        '{"imdb_rating": "7,5"}',
        '{"imdb_rating": ""}',
        '{"imdb_rating": true}',
    ),
    *(
        '{"imdb_rating": 7}',
        '{"imdb_rating": 1e1}',
        '{"imdb_rating": 8.6, "id": "other"}',
        '{"id": 5}',
    ),
    *(
        '{"genres": "Drama"}',
        '{"genres": [1]}',
        '{"genres": [["a"]]}',
        '{"genres": ["b", null, "b", "a"]}',
    ),
    *(
        '{"genres": [{"x": 1}]}',
        '{"actors": {"id": "p", "role": "x"}}',
        '{"actors": ["Ann"]}',
    ),
    *('{"actors": [[{"role": "x"}]]}', '{"writers": [5, {"id": "p", "role": null}]}'),
    *(
        '{"directors": [{"id": 5}]}',
        '{"directors": [null, {}, {"name": null, "id": "p"}], "actors": null}',
    ),
    '{"title": "\\u041a\\n\\"\\\\ \\ud83c\\udfac", "description": "Кино", "actors_names": ["", null]}',
]
BAD_ACTIONS = [
    *(None, "", "{}", '{"index": "movies"}', '{"index": {"_index": "movies"}}'),
    '{"index": {"_index": "movies",',
    *(
        '{"index": {"_index": "movies", "_id": ""}}',
        '{"index": {"_index": "movies", "_id": 5}}',
    ),
    *(
        '{"index": {"_index": "Movies", "_id": "a"}}',
        '{"index": {"_index": "movies", "_id": "a"}} x',
    ),
    '[{"index": {"_index": "movies", "_id": "a"}}]',
]
EDIT_KINDS = [
    *("add_credit", "remove_credit", "add_genre", "remove_genre", "rename_person") * 5,
    *("rename_genre", "delete_film", "Add_credit", None),
]
STOP_WORDS = [
    *((word, "english") for word in ("the", "a", "of", "it", "unused")),
    *((word, "russian") for word in ("и", "еще", "strom")),
    ("camp", "klingon"),
]


class EdgeCaseCatalog:
    """Generates the input tables deterministically from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.film_ids = [
            "",
            "F1",
            "f1 ",
            "é",
            "Ｚ",
            "𝒜",
            *(f"f{i}" for i in range(225)),
        ]
        self.person_ids = [f"p{i}" for i in range(60)]
        self.genre_ids = [f"g{i}" for i in range(len(GENRES))]
        self.linked_ids = [*self.film_ids[:40], "new1", "new2", "new3"]

    def tables(self) -> dict[str, list]:
        """Generate the rows of every input table, keyed by table name."""
        genre_links = self._with_repeats([self._genre_link() for _ in range(90)])
        credits = self._with_repeats([self._credit() for _ in range(150)])
        return {
            "film_work": [
                self._film(film_id, self.pick(FILM_TIMES)) for film_id in self.film_ids
            ],
            "genre": list(zip(self.genre_ids, GENRES)),
            "genre_film_work": genre_links,
            "person": [(person_id, self.pick(NAMES)) for person_id in self.person_ids],
            "person_film_work": credits,
            "film_change": self._feed(self._change() for _ in range(110)),
            "catalog_edit": self._feed(
                self._edit(credits, genre_links) for _ in range(120)
            ),
            "film_extract": self._feed(
                self._extract_row(text) for text in PERSON_JSON * 5
            ),
            "bulk_item": self._feed(self._bulk_items()),
            "search_request": [
                {"request_id": i, **row} for i, row in enumerate(self._requests())
            ],
            "sync_state": [(f"job{i}", cursor) for i, cursor in enumerate(CURSORS)],
            "stop_word": STOP_WORDS,
            "search_click": self._feed(self._click() for _ in range(300)),
        }

    def _text(self, max_words: int) -> str | None:
        if self.random.random() < 0.2:
            return self.pick(EDGE_CASE_TEXTS)
        words = self.random.choices(WORDS, k=self.random.randint(1, max_words))
        if self.random.random() < 0.15:
            words.append(self._mistyped(self.pick(WORDS)))
        return self.pick([" ", ", ", "-", ". "]).join(words)

    def _mistyped(self, word: str) -> str:
        pos = self.random.randrange(len(word))
        suffix = word[pos:]
        return word[:pos] + self.pick(
            [suffix[1:], f"ж{suffix}", f"q{suffix[1:]}", suffix[1::-1] + suffix[2:]]
        )

    def _film(self, film_id: str, modified: Any) -> tuple:
        title = self._text(self.pick([2, 3, 3, 30]))
        return (
            film_id,
            title,
            self._text(45),
            self.pick(RATINGS),
            "movie",
            None,
            modified,
        )

    def _genre_link(self) -> tuple:
        return self.pick([*self.linked_ids, None]), self.pick(
            [*self.genre_ids, None, "gone"]
        )

    def _credit(self) -> tuple:
        person_id = self.pick([*self.person_ids, None, "gone"])
        return self.pick([*self.linked_ids, None]), person_id, self.pick(ROLES)

    def _change(self) -> tuple:
        arrived_at = self.pick(ARRIVALS)
        modified = self.pick(
            [None, FILM_TIMES[-1], *(arrived_at - lag for lag in LAGS)]
        )
        return arrived_at, *self._film(self.pick(self.linked_ids), modified)

    def _edit(self, credits: list[tuple], genre_links: list[tuple]) -> tuple:
        kind = self.pick(EDIT_KINDS)
        film_id, person_id, role = self.pick([*credits[:12], self._credit()])
        genre_film_id, genre_id = self.pick([*genre_links[:12], self._genre_link()])
        film_id = genre_film_id if kind in ("add_genre", "remove_genre") else film_id
        return (
            self.pick(ARRIVALS),
            kind,
            film_id,
            person_id,
            genre_id,
            role,
            self.pick(NAMES + GENRES),
        )

    def _click(self) -> tuple:
        query = self.pick(
            [self._text(1), self._text(4), self._text(4), self.pick(NAMES + GENRES)]
        )
        return self.pick(ARRIVALS), query, self.pick([*self.linked_ids, None])

    def _extract_row(self, persons_json: str | None) -> tuple:
        genres = self.pick([None, [], ["b", None, "a", "b"]])
        text_fields = self._text(3), self._text(5), self.pick(EXTRACT_RATINGS)
        return (
            f"x{self.random.randrange(20)}",
            *text_fields,
            None,
            None,
            self.pick(FILM_TIMES),
            genres,
            persons_json,
        )

    def _bulk_items(self) -> list[tuple]:
        def make_action() -> str:
            return json.dumps(
                {"index": {"_index": "movies", "_id": f"b{self.random.randrange(40)}"}}
            )

        line_pairs = [
            *((make_action(), body) for body in BODIES * 2),
            *((action, "{") for action in BAD_ACTIONS),
        ]
        return [(self.pick(ARRIVALS), *pair) for pair in line_pairs]

    def _requests(self) -> list[dict[str, Any]]:
        def make_clause(fields: list) -> tuple:
            field = self.pick(fields)
            values = {"id": self.film_ids, "genres": GENRES}.get(field) or [
                self._text(3)
            ]
            if field and "name" in field:
                values = NAMES
            return field, self.pick(
                self.person_ids if field and field.endswith(".id") else values
            )

        def make_clauses(fields: list) -> list[tuple]:
            return [make_clause(fields) for _ in range(self.pick([0, 1, 2, 2, 3]))]

        field_pool = [*INDEXED_FIELDS, "id", "description", "title", "plot", None]
        search_requests: list[dict[str, Any]] = [
            {"kind": kind} for kind in (*requests.KINDS, "prefix", None)
        ]
        search_requests += [
            {"kind": "must", "clauses": [None]},
            requests.must([("title", "camp")] * 2),
        ]
        search_requests += [
            requests.term("genres", ""),
            requests.match("genres", ""),
            requests.term("id", ""),
        ]
        for _ in range(25):
            size = self.pick([None, None, -1, 0, 1, 3, 50])
            text = self._text(3)
            fields = self.random.choices(field_pool, k=4)
            search_requests += [
                requests.term(*make_clause(field_pool), size),
                requests.match(*make_clause(field_pool), size),
                requests.multi_match(fields, text, size),
                requests.fuzzy(fields, text, size),
                requests.free_text(text, size),
                requests.must(
                    make_clauses(self.pick([ROOT_FIELDS[:2], ROOT_FIELDS, field_pool])),
                    size,
                ),
                requests.nested(
                    "actors",
                    make_clauses(self.pick([["actors.name"], NESTED_FIELDS])),
                    size,
                ),
            ]
        return [*search_requests, requests.match_all(0), requests.match_all(3)]

    def _feed(self, rows) -> list[tuple]:
        """Assign non-contiguous IDs independent of arrival order, and duplicate some rows to simulate redelivery."""
        records = list(rows)
        row_ids = self.random.sample(range(-5, 10 * len(records)), len(records))
        return self._with_repeats(
            [(row_id, *row) for row_id, row in zip(row_ids, records)]
        )

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 5)
