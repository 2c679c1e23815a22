"""Six synthetic films with their genres and persons."""

from tests.support import at


def film(
    film_id: str, modified: str | None, title=None, description=None, rating=None
) -> dict:
    """Build a film row."""
    text_fields = {"title": title, "description": description}
    return {
        "id": film_id,
        **text_fields,
        "rating": rating,
        "modified": modified and at(modified),
    }


def change(
    change_id: int, film_id: str, modified: str | None, title=None, description=None
) -> dict:
    """Build a change feed row."""
    metadata = {"change_id": change_id, "arrived_at": at("2024-07-01T10:00:00")}
    return metadata | film(film_id, modified, title, description)


def edit(edit_id: int, kind: str, **values: str | None) -> dict:
    """Build an edit feed row."""
    return {
        "edit_id": edit_id,
        "arrived_at": at("2024-07-01"),
        "edit_kind": kind,
        **values,
    }


TABLES = {
    "film_work": [
        film("f1", "2024-01-01", "Summer Camp", "the camping trips", 8.6),
        film("f2", "2024-01-02"),
        film("f3", "2024-01-02", "", "", 0.0),
        film("f4", "2024-01-03", " ", "N/A", 5.5),
        film("f5", "2024-01-04", "Книги и фильмы", "cmap", 7.0),
        film("f6", None, "Never synced", "no change time", 1.0),
    ],
    "genre": [("g1", "Comedy"), ("g2", "Sci-Fi")],
    "genre_film_work": [
        ("f1", "g1"),
        ("f1", "g1"),
        ("f1", "g2"),
        ("f3", "g2"),
        ("f4", "g9"),
        ("f5", "g2"),
    ],
    "person": [
        ("p1", "Dravo Camp"),
        ("p2", "Dravo Camp"),
        ("p3", "Kim Reed"),
        ("p4", None),
        ("p5", "Dravo Stone"),
        ("p6", "Ann Camp"),
        ("p7", ""),
    ],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p2", "actor"),
        ("f1", "p1", "director"),
        ("f3", "p3", "writer"),
        ("f4", "p4", "actor"),
        ("f4", "p3", None),
        ("f4", "p3", "producer"),
        ("f4", "p5", "Actor"),
        ("f4", "p9", "actor"),
        ("f4", "p7", "writer"),
        ("f5", "p5", "actor"),
        ("f5", "p6", "actor"),
    ],
    "stop_word": [("the", "english"), ("a", "english"), ("и", "russian")],
}
