"""Person-level views of the catalog. ``credits`` is the output of ``documents.get_document_credits``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    md5,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)

from reeldex.functions.analyzer import lowercase_tokens
from reeldex.functions.defaults import array_or_empty
from reeldex.functions.edit_distance import one_edit_keys
from reeldex.functions.evaluation import built_once
from reeldex.operators.graph import connected_components, compute_bfs_distances
from reeldex.operators.ranking import top_n_per_group
from reeldex.operators.vocabulary import MIN_TYPO_LENGTH
from reeldex.workspace import (
    pin,
    materialize_for_join,
    repartition_across_cores,
    repartition_small_input,
)

MAX_TOP_FILMS = 10
_ROLE_BY_COUNT_COLUMN = {"directed": "director", "acted": "actor", "wrote": "writer"}

PERSON_DOCUMENT_SCHEMA = (
    "id string, full_name string, films bigint, directed bigint, acted bigint, wrote bigint, "
    "genres array<string>, best_films array<struct<id:string,title:string>>"
)


def build_person_documents(
    persons: DataFrame, credits: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build one document per person with film counts by role, genres and top-rated films.

    A person's full filmography is never collected: counts and genres use partial aggregation, and
    the top-N limit is applied before the shuffle.
    """
    role_counts = credits.groupBy("id", "person_id").agg(
        *(
            count_if(col("role") == role).alias(name)
            for name, role in _ROLE_BY_COUNT_COLUMN.items()
        )
    )
    person_films = pin(
        role_counts.join(documents.select("id", "title", "imdb_rating", "genres"), "id")
    )
    film_counts = person_films.groupBy("person_id").agg(
        count("*").alias("films"),
        *(F.sum(name).alias(name) for name in _ROLE_BY_COUNT_COLUMN),
    )
    genres = (
        person_films.select("person_id", explode("genres").alias("genre"))
        .groupBy("person_id")
        .agg(sort_array(collect_set("genre")).alias("genres"))
    )
    films_by_rank = sort_array(
        collect_list(struct("rank", struct("id", "title").alias("film")))
    )
    top_films = (
        top_n_per_group(
            person_films, ["person_id"], [desc("imdb_rating"), "id"], MAX_TOP_FILMS
        )
        .groupBy("person_id")
        .agg(films_by_rank["film"].alias("best_films"))
    )
    summary = film_counts.join(top_films, "person_id").join(genres, "person_id", "left")
    return persons.join(
        summary.withColumnRenamed("person_id", "id"), "id", "left"
    ).select(
        "id",
        "full_name",
        *(zeroifnull(name).alias(name) for name in ["films", *_ROLE_BY_COUNT_COLUMN]),
        *(array_or_empty(col(name)).alias(name) for name in ["genres", "best_films"]),
    )


def group_name_variants(persons: DataFrame) -> DataFrame:
    """Group persons whose normalized names are equal or transitively linked by single-character edits.

    Returns the members of groups of two or more, with ``group_size`` and the smallest id of the
    group as ``group_id``.
    """
    normalized_name = array_join(lowercase_tokens(col("full_name")), " ").alias("name")
    # Use the name's hash as its node id, so a long name is not repeated for each of its edit keys.
    node_id = unhex(md5("name"))
    person_nodes = pin(
        repartition_small_input(persons, "id")
        .select("id", normalized_name)
        .withColumn("node", node_id)
    )
    person_nodes = person_nodes.filter(col("name") != "")
    distinct_names = (
        person_nodes.select("node", "name")
        .filter(length("name") >= MIN_TYPO_LENGTH)
        .distinct()
    )
    # Distinct names that share a key differ in one character, so the alphabet size bounds each window partition.
    edit_key_window = Window.partitionBy("high", "low")
    edges = (
        repartition_across_cores(distinct_names, "node")
        .select(col("node").alias("a"), inline(built_once(one_edit_keys, "name")))
        .select("a", F.min("a").over(edit_key_window).alias("b"))
        .filter(col("a") != col("b"))
    )
    labeled = person_nodes.join(
        materialize_for_join(connected_components(pin(edges))), "node", "left"
    )
    members = labeled.select("id", coalesce("component", "node").alias("component"))
    groups = (
        members.groupBy("component")
        .agg(F.min("id").alias("group_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return members.join(materialize_for_join(groups), "component").drop("component")


def find_film_components(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Find the connected components of films linked by shared persons.

    Each film gets the smallest film id in its component as ``component_id``, plus the component's
    ``films`` and ``people`` counts. Linking each of a person's films to the one with the smallest
    id connects them without generating all pairs.
    """
    film_persons = pin(credits.select("id", "person_id"))
    first_films = materialize_for_join(
        film_persons.groupBy("person_id").agg(F.min("id").alias("first_film"))
    )
    edges = film_persons.join(first_films, "person_id").filter(
        col("id") != col("first_film")
    )
    components = connected_components(
        pin(edges.select("id", "first_film").toDF("a", "b").distinct())
    )
    person_counts = first_films.groupBy(col("first_film").alias("id")).agg(
        count("*").alias("debuts")
    )
    members = pin(
        films.select("id")
        .join(components.toDF("id", "component"), "id", "left")
        .join(person_counts, "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("component_id"),
        count("*").alias("films"),
        zeroifnull(F.sum("debuts")).alias("people"),
    )
    return members.join(materialize_for_join(component_stats), "component").drop(
        "component", "debuts"
    )


def compute_collaboration_distances(credits: DataFrame, source_name: str) -> DataFrame:
    """Compute each credited person's distance, in shared films, from anyone named exactly ``source_name``.

    ``distance`` and ``nearest_id`` are null for unreachable persons.
    """
    memberships = pin(
        credits.select("person_id", "id", col("name") == source_name).toDF(
            "member", "group", "named"
        )
    )
    distances = compute_bfs_distances(
        memberships.drop("named"),
        memberships.filter("named").select("member").distinct(),
    )
    all_members = (
        memberships.select("member").distinct().join(distances, "member", "left")
    )
    return all_members.select("member", "distance", "nearest").toDF(
        "person_id", "distance", "nearest_id"
    )
