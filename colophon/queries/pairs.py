"""Queries that analyse candidate pairs and group them into connected components."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import evidence, grouping
from colophon.plans import duplicates, publishers
from colophon.queries import definitions as sql
from colophon.sources.folders import workspace
from colophon.sources.tables import read_table, table_path

_ACCEPTED_LINKS = (
    "SELECT DISTINCT name_from, name_to FROM scored_pairs WHERE similarity >= 0.9"
)


def _read_accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouping.filter_accepted_pairs(read_table(spark, data_dir, "scored_pairs"))


def export_accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs that meet the tuned threshold to CSV and read them back."""
    pairs_path = table_path(data_dir, "scored_pairs")
    return duplicates.export_accepted_pairs(
        spark, pairs_path, workspace(spark, "accepted")
    )


EXPORT_ACCEPTED_PAIRS_SQL = "SELECT * FROM scored_pairs WHERE similarity >= 0.9"


def pair_identifier_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored identifiers support each candidate pair."""
    stored = read_table(spark, data_dir, "stored_publishers")
    return evidence.collect_identifier_evidence(
        read_table(spark, data_dir, "scored_pairs"), stored
    )


PAIR_IDENTIFIER_EVIDENCE_SQL = f"""
WITH {sql.NAME_IDENTIFIERS},
registered AS (SELECT literal FROM held WHERE scheme = 'crossref'),
counted AS (
    SELECT name_from, name_to, max(similarity) AS similarity,
           count(DISTINCT b.identifier) FILTER (b.scheme = 'omid') AS shared_omids,
           count(DISTINCT b.identifier) FILTER (b.scheme = 'crossref') AS shared_crossrefs
    FROM scored_pairs
    LEFT JOIN held a ON a.literal = name_from
    LEFT JOIN held b ON b.literal = name_to AND b.scheme = a.scheme AND b.identifier = a.identifier
    GROUP BY name_from, name_to
)
SELECT *, CASE WHEN shared_omids + shared_crossrefs > 0 THEN 'shared_id'
               WHEN name_from IN (FROM registered) AND name_to IN (FROM registered)
               THEN 'different_crossref' ELSE 'none' END AS evidence
FROM counted
"""


def pair_difference_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how each accepted pair differs, e.g. by punctuation, word order or stop words."""
    return evidence.classify_pair_differences(_read_accepted_pairs(spark, data_dir))


_NO_STOP_WORD = "word NOT IN ('the', 'of', 'and', 'for', 'de')"
PAIR_DIFFERENCE_KINDS_SQL = f"""
WITH worded AS (
    SELECT *, {sql.words("name_from")} AS a, {sql.words("name_to")} AS b,
           {sql.words("regexp_replace(name_from, '[(][^()]*[)]', '', 'g')")} AS c,
           {sql.words("regexp_replace(name_to, '[(][^()]*[)]', '', 'g')")} AS d
    FROM ({_ACCEPTED_LINKS})
)
SELECT name_from, name_to, CASE
    WHEN len(a) = 0 OR len(b) = 0 THEN 'other'
    WHEN array_to_string(a, '') = array_to_string(b, '') THEN 'punctuation'
    WHEN list_sort(a) = list_sort(b) THEN 'word_order'
    WHEN [word FOR word IN a IF {_NO_STOP_WORD}] = [word FOR word IN b IF {_NO_STOP_WORD}]
        THEN 'stop_words'
    WHEN len(c) = len(d) AND list_bool_and(
        [starts_with(c[i], d[i]) OR starts_with(d[i], c[i]) FOR i IN range(1, len(c) + 1)]
    ) THEN 'abbreviation'
    ELSE 'other' END AS kind
FROM worded
"""


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked by accepted pairs into connected components, one per publisher."""
    return grouping.group_linked_names(_read_accepted_pairs(spark, data_dir))


DUPLICATE_COMPONENTS_SQL = f"WITH RECURSIVE {sql.connected_components_sql(_ACCEPTED_LINKS)} SELECT * FROM grouped"


def identifier_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored names into connected components by shared OMIDs and Crossref IDs."""
    return grouping.group_by_shared_identifiers(
        read_table(spark, data_dir, "stored_publishers")
    )


_IDENTIFIER_LINKS = """
SELECT a.literal, b.literal FROM held a JOIN held b USING (scheme, identifier)
WHERE a.literal <> '' AND a.literal < b.literal
UNION SELECT literal, literal FROM stored_publishers WHERE literal <> ''
"""
IDENTIFIER_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.NAME_IDENTIFIERS}, {sql.connected_components_sql(_IDENTIFIER_LINKS)}
SELECT literal, group_name, group_size, group_omids FROM grouped
JOIN (SELECT group_name, count(DISTINCT pub_omid) AS group_omids
      FROM grouped JOIN stored_publishers USING (literal) GROUP BY group_name) USING (group_name)
"""


def canonical_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name in the dump to its canonical name, with record counts per name and group."""
    records_path, pairs_path = (
        table_path(data_dir, name) for name in ("dump_records", "scored_pairs")
    )
    return publishers.canonicalize_records(
        spark, records_path, pairs_path, workspace(spark, "canonical")
    )


CANONICAL_PUBLISHERS_SQL = f"""
WITH RECURSIVE {sql.PARSED_RECORDS}, {sql.connected_components_sql(_ACCEPTED_LINKS)}
SELECT literal, num_records,
       first(literal) OVER (kin ORDER BY num_records DESC, literal) AS canonical_name,
       (sum(num_records) OVER kin)::BIGINT AS group_records
FROM (SELECT literal, count(*) AS num_records FROM parsed WHERE literal IS NOT NULL GROUP BY 1)
LEFT JOIN grouped USING (literal)
WINDOW kin AS (PARTITION BY coalesce(group_name, literal))
"""


def omid_merge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each OMID to its merge target, based on identical names and accepted pairs."""
    stored_path, pairs_path = (
        table_path(data_dir, name) for name in ("stored_publishers", "scored_pairs")
    )
    return publishers.plan_merges(
        spark, stored_path, pairs_path, workspace(spark, "merges")
    )


def _not_placeholder_sql(name: str) -> str:
    placeholders = "'', 'sn', 'na', 'unknown', 'theauthor', 'universitypress'"
    return rf"regexp_replace(lower({name}), '\PL', '', 'g') NOT IN ({placeholders})"


_MERGE_LINKS = f"""
SELECT 'id ' || pub_omid, 'id ' || pub_omid FROM stored_publishers WHERE pub_omid IS NOT NULL
UNION SELECT 'id ' || pub_omid, 'name ' || literal FROM stored_publishers
      WHERE pub_omid IS NOT NULL AND {_not_placeholder_sql("literal")}
UNION SELECT 'name ' || name_from, 'name ' || name_to FROM ({_ACCEPTED_LINKS})
      WHERE {_not_placeholder_sql("name_from")} AND {_not_placeholder_sql("name_to")}
"""
OMID_MERGE_MAP_SQL = f"""
WITH RECURSIVE {sql.connected_components_sql(_MERGE_LINKS)}
SELECT literal[4:] AS pub_omid, group_name[4:] AS merged_into,
       count(*) OVER (PARTITION BY group_name) AS group_omids
FROM grouped WHERE starts_with(literal, 'id ')
"""


def apply_publisher_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump's publisher strings with surviving OMIDs, and without entries that then repeat."""
    records_path = table_path(data_dir, "dump_records")
    work_dir = workspace(spark, "corrected")
    corrected = publishers.apply_merges(
        spark, records_path, omid_merge_map(spark, data_dir), work_dir
    )
    return corrected.select("id", "publisher", "num_replaced", "num_dropped")


_OMID = rf"omid:([^\]{sql.WHITESPACE_CHARS}]+)"
APPLY_PUBLISHER_MERGES_SQL = f"""
WITH entries AS (
    SELECT *, regexp_extract(entry, '{sql.ID_BLOCK}') AS id_block,
           nullif(regexp_extract(id_block, '{_OMID}', 1), '') AS pub_omid
    FROM (SELECT publisher, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS place
          FROM (SELECT DISTINCT publisher, string_split(publisher, '; ') AS pieces
                FROM dump_records))
),
rewritten AS (
    SELECT publisher, place, merged_into <> pub_omid AS is_replaced,
           regexp_replace(id_block, '{_OMID}', 'omid:' || merged_into) AS new_block,
           if(is_replaced, regexp_replace(entry, '{sql.ID_BLOCK}', new_block), entry) AS new_entry,
           row_number() OVER (
               PARTITION BY publisher, pub_omid IS NULL, coalesce(merged_into, pub_omid, entry)
               ORDER BY place
           ) > 1 AS is_dropped
    FROM entries LEFT JOIN ({OMID_MERGE_MAP_SQL}) USING (pub_omid)
),
corrected AS (
    SELECT publisher, string_agg(new_entry, '; ' ORDER BY place) FILTER (NOT is_dropped) AS joined,
           count(*) FILTER (is_replaced) AS replaced, count(*) FILTER (is_dropped) AS dropped
    FROM rewritten GROUP BY publisher
)
SELECT id, joined AS publisher, coalesce(replaced, 0) AS num_replaced,
       coalesce(dropped, 0) AS num_dropped
FROM dump_records LEFT JOIN corrected USING (publisher)
"""
