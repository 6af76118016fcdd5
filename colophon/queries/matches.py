"""Queries that match names by string similarity."""

from pyspark.sql import DataFrame, SparkSession

from colophon.functions.text import longest_word
from colophon.lineage import materialize
from colophon.operators import cleaning, matching, tfidf
from colophon.plans import duplicates, review
from colophon.queries import definitions as sql
from colophon.queries.deliveries import land_archives
from colophon.queries.dump import distinct_names, raw_table
from colophon.schemas import NOISE
from colophon.sources.folders import join, workspace
from colophon.sources.tables import read_table, table_path

_IN_CLUSTERS = sql.similarity_sql(
    "SELECT *, label AS block FROM clustered_names WHERE label <> -1"
)
_KEPT_PICKS = """
kept AS (
    SELECT picks.block, name_from, similarity, name_to,
           a.entry_id AS entry_id_from, b.entry_id AS entry_id_to
    FROM picks JOIN names a ON a.literal = name_from JOIN names b ON b.literal = name_to
    WHERE similarity >= 0.8 AND name_from < name_to
)"""
_HAS_GRAM = (
    f"regexp_matches(array_to_string({sql.words('literal')} || [''], ' '), '[^ ]{{3}}')"
)


def _read_labelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clustered_names")


def _read_clustered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.drop_noise(_read_labelled_names(spark, data_dir))


def fuzzy_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: each name's best match in its cluster, with similarity >= 0.8."""
    return duplicates.match_names(
        spark, _read_labelled_names(spark, data_dir), workspace(spark, "match")
    )


FUZZY_DUPLICATE_PAIRS_SQL = (
    f"WITH {_IN_CLUSTERS}, {_KEPT_PICKS} SELECT * EXCLUDE (block) FROM kept"
)


def block_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trigram TF-IDF weights for each name, fitted separately per cluster."""
    return tfidf.gram_weights(_read_clustered_names(spark, data_dir), "label")


BLOCK_TFIDF_SQL = f"""
WITH {_IN_CLUSTERS}
SELECT block AS label, literal, gram, gram_count, doc_freq, weight FROM weights
"""


def block_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar pairs in each cluster, including those that the best-match rule drops."""
    return matching.find_similar_pairs(_read_clustered_names(spark, data_dir))


BLOCK_SIMILARITY_JOIN_SQL = f"""
WITH {_IN_CLUSTERS}
SELECT s.block AS label, name_from, s.name_to, s.similarity, s.name_to = picks.name_to AS is_best
FROM scores s JOIN picks USING (name_from) WHERE s.similarity >= 0.8 AND name_from < s.name_to
"""


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clustered name's best match in its cluster, with no similarity threshold."""
    return matching.find_best_matches(_read_clustered_names(spark, data_dir))


BEST_MATCH_SQL = f"""
WITH {_IN_CLUSTERS}
SELECT label, literal AS name_from, name_to, coalesce(similarity, 0) AS similarity
FROM names LEFT JOIN picks ON literal = picks.name_from
"""


def duplicate_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether names that share an OMID are matched and, if not, which stage drops them."""
    stored_path = table_path(data_dir, "stored_publishers")
    work_dir = workspace(spark, "recall")
    return review.audit_recall(
        spark, stored_path, _read_labelled_names(spark, data_dir), work_dir
    )


DUPLICATE_RECALL_AUDIT_SQL = f"""
WITH {_IN_CLUSTERS}, {_KEPT_PICKS},
filed AS (
    SELECT DISTINCT s.pub_omid, literal, label
    FROM stored_publishers s LEFT JOIN clustered_names USING (literal)
),
kin AS (
    SELECT a.*, b.literal AS partner, b.label AS partner_label
    FROM filed a JOIN filed b ON a.pub_omid = b.pub_omid AND a.literal <> b.literal
)
SELECT pub_omid, literal, label, CASE
    WHEN count(kept.name_from) > 0 THEN 'found'
    WHEN label IS NULL THEN CASE WHEN {sql.IS_CJK} THEN 'cjk' ELSE 'unlabelled' END
    WHEN label = -1 THEN 'noise'
    WHEN count(*) FILTER (partner_label = label) = 0 THEN 'separated'
    WHEN coalesce(max(picks.similarity), 0) < 0.8 THEN 'low_score'
    WHEN NOT bool_or(picks.name_to = partner) THEN 'other_pick'
    ELSE 'name_order' END AS outcome
FROM kin LEFT JOIN picks ON picks.name_from = literal
LEFT JOIN kept
ON kept.name_from = least(literal, partner) AND kept.name_to = greatest(literal, partner)
GROUP BY pub_omid, literal, label
"""


def unmatchable_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of clusters in which no name has a usable trigram."""
    work_dir = workspace(spark, "unmatchable")
    return duplicates.set_aside_unmatchable(
        _read_clustered_names(spark, data_dir), work_dir
    )


UNMATCHABLE_BLOCKS_SQL = f"""
SELECT label, literal, count(*) OVER (PARTITION BY label) AS block_size, 'no_grams' AS reason
FROM clustered_names WHERE label <> -1 QUALIFY NOT bool_or({_HAS_GRAM}) OVER (PARTITION BY label)
"""


def word_block_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the dump, using each name's longest word as the blocking key."""
    names = distinct_names(spark, data_dir).withColumn(
        "block_key", longest_word("literal")
    )
    return matching.find_duplicate_pairs(materialize(names), "block_key")


_BY_LONGEST_WORD = f"""
SELECT *, coalesce(list_min([
    {{'shortness': -length(word), 'word': word}}
    FOR word IN {sql.words("literal")} IF length(word) >= 3 AND word <> 'publishing'
])['word'], '') AS block
FROM distinct_names
"""
WORD_BLOCK_DUPLICATE_PAIRS_SQL = f"""
WITH {sql.DISTINCT_NAMES}, {sql.similarity_sql(_BY_LONGEST_WORD)}, {_KEPT_PICKS}
SELECT block AS block_key, * EXCLUDE (block) FROM kept
"""


def noise_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates among names labelled as noise, treating them as a single block."""
    names = _read_labelled_names(spark, data_dir)
    return matching.find_duplicate_pairs(names.filter(names.label == NOISE)).drop(
        "label"
    )


NOISE_DUPLICATE_PAIRS_SQL = f"""
WITH {sql.similarity_sql("SELECT *, 0 AS block FROM clustered_names WHERE label = -1")}, {_KEPT_PICKS}
SELECT * EXCLUDE (block) FROM kept
"""


def unblocked_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all highly similar pairs without blocking, and flag those in the same cluster."""
    names = _read_labelled_names(spark, data_dir)
    return matching.flag_same_cluster(matching.find_unblocked_pairs(names), names)


UNBLOCKED_SIMILAR_NAMES_SQL = f"""
WITH {sql.similarity_sql("SELECT *, 0 AS block FROM clustered_names")}
SELECT name_from, name_to, similarity, a.label = b.label AND a.label <> -1 AS same_cluster
FROM scores JOIN names a ON a.literal = name_from JOIN names b ON b.literal = name_to
WHERE similarity >= 0.9 AND name_from < name_to
"""


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all highly similar names in the dump cheaply, without embeddings or clusters."""
    names = materialize(cleaning.distinct_literals(raw_table(spark, data_dir)))
    return matching.find_unblocked_pairs(names, approximate=True)


def non_latin_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs among the stored names that the main matcher drops or cannot score."""
    names = matching.find_unscorable_names(
        read_table(spark, data_dir, "stored_publishers")
    )
    return matching.find_unicode_pairs(names)


NON_LATIN_DUPLICATE_PAIRS_SQL = rf"""
WITH lowered AS (
    SELECT DISTINCT literal, regexp_replace(
        lower(regexp_replace(literal, '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g')), '[^\pL\pM\pN]', '', 'g'
    ) AS symbols
    FROM stored_publishers WHERE {sql.IS_CJK} OR NOT {_HAS_GRAM}
),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY literal) AS size
    FROM (SELECT DISTINCT literal, substr(symbols, place, 3) AS piece
          FROM (SELECT *, unnest(range(1, length(symbols) - 1)) AS place FROM lowered))
)
SELECT a.literal AS name_from, b.literal AS name_to,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.literal < b.literal
GROUP BY a.literal, b.literal, a.size, b.size HAVING similarity >= 0.8
"""


def match_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new name in the dump to the most similar stored name."""
    stored = cleaning.drop_cjk_names(read_table(spark, data_dir, "stored_publishers"))
    names = cleaning.distinct_literals(raw_table(spark, data_dir))
    return matching.match_new_names(names, stored.select("literal").distinct())


_KNOWN_AND_NEW = f"""
SELECT literal, 0 AS block, bool_or(is_stored) AS is_known
FROM (SELECT literal, true AS is_stored FROM stored_publishers WHERE NOT {sql.IS_CJK}
      UNION ALL SELECT literal, false FROM distinct_names)
GROUP BY literal
"""
MATCH_NEW_NAMES_SQL = f"""
WITH {sql.DISTINCT_NAMES}, {sql.similarity_sql(_KNOWN_AND_NEW, corpus="is_known")}
SELECT literal, name_to AS known_name, similarity
FROM names LEFT JOIN picks ON literal = name_from AND similarity >= 0.8 WHERE NOT is_known
"""


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dump's names from scratch and find likely duplicates within each cluster."""
    records_path, vectors_path = (
        table_path(data_dir, name) for name in ("dump_records", "name_vectors")
    )
    return duplicates.find_duplicates(
        spark, records_path, workspace(spark, "find"), vectors=vectors_path
    )


def archives_to_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate names in the archives, saving the output of each stage."""
    work_dir = workspace(spark, "archives-to-duplicates")
    archives = land_archives(spark, data_dir, work_dir)
    return duplicates.archives_to_duplicates(
        spark, archives, join(work_dir, "data"), join(work_dir, "results")
    )
