"""Queries that profile exact duplicates among the stored publishers."""

from pyspark.sql import DataFrame, SparkSession

from colophon.functions.scripts import CYRILLIC_RANGES, build_character_class
from colophon.operators import cleaning, profiling
from colophon.plans import publishers, review
from colophon.queries import definitions as sql
from colophon.sources.folders import workspace
from colophon.sources.tables import read_table, table_path


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_publishers")


def duplication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Crossref coverage and the number of duplicated OMIDs, Crossref ID lists and names."""
    stored_path = table_path(data_dir, "stored_publishers")
    work_dir = workspace(spark, "profile")
    return publishers.profile_publishers(
        spark, stored_path, work_dir, identifier_groups=False
    )


_SHARED_VALUES = """
shared_values AS (
    SELECT *, count(*) OVER (PARTITION BY shared, shared_value) AS num_entries
    FROM (SELECT unnest(['omid', 'crossref', 'name']) AS shared,
                 unnest([pub_omid, pub_cr, literal]) AS shared_value, * FROM stored_publishers)
    WHERE shared_value IS NOT NULL QUALIFY num_entries > 1
)"""
DUPLICATION_PROFILE_SQL = f"""
WITH {_SHARED_VALUES}
SELECT 'rows' AS metric, count(*) AS value FROM stored_publishers
UNION ALL SELECT 'with_crossref', count(*) FROM stored_publishers WHERE pub_cr <> ''
UNION ALL SELECT 'multi_crossref', count(*) FROM stored_publishers WHERE contains(pub_cr, ';')
UNION ALL SELECT shared || '_groups', count(DISTINCT shared_value)
          FROM (VALUES ('omid'), ('crossref'), ('name')) AS kinds(shared)
          LEFT JOIN shared_values USING (shared) GROUP BY shared
"""


def duplicate_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member of each OMID, Crossref or name duplicate group, of any size."""
    return profiling.duplicate_group_members(_stored(spark, data_dir))


DUPLICATE_GROUP_MEMBERS_SQL = f"WITH {_SHARED_VALUES} SELECT * FROM shared_values"


def rank_identifier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank duplicated OMIDs and Crossref ID lists by group size within each identifier type."""
    stored_path = table_path(data_dir, "stored_publishers")
    return publishers.rank_identifier_groups(
        spark, stored_path, workspace(spark, "ranked")
    )


RANK_IDENTIFIER_GROUPS_SQL = f"""
WITH {_SHARED_VALUES}
SELECT shared AS id_kind, shared_value AS identifier, count(*) AS num_entries,
       rank() OVER (PARTITION BY shared ORDER BY count(*) DESC) AS size_rank
FROM shared_values WHERE shared <> 'name' GROUP BY shared, shared_value
"""


def flag_non_latin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored name contains CJK or Cyrillic characters."""
    return cleaning.flag_non_latin_names(_stored(spark, data_dir))


FLAG_NON_LATIN_NAMES_SQL = f"""
SELECT DISTINCT literal, {sql.IS_CJK} AS is_cjk,
       regexp_matches(literal, '{build_character_class(CYRILLIC_RANGES)}') AS is_cyrillic,
       is_cjk OR is_cyrillic AS is_not_latin
FROM stored_publishers
"""


def multi_crossref_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers that list multiple Crossref IDs."""
    return profiling.find_multi_crossref_publishers(_stored(spark, data_dir))


MULTI_CROSSREF_PUBLISHERS_SQL = """
SELECT entry_id, literal, pub_omid, pub_cr,
       list_unique([nullif(trim(piece, ' '), '') FOR piece IN string_split(pub_cr, ';')])::BIGINT
           AS num_ids
FROM stored_publishers WHERE contains(pub_cr, ';')
"""


def omid_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OMIDs shared by multiple rows, with their associated names and IDs."""
    return profiling.find_omid_groups(_stored(spark, data_dir))


OMID_DUPLICATE_GROUPS_SQL = """
SELECT pub_omid, list(entry_id ORDER BY literal, pub_cr NULLS FIRST) AS entry_ids,
       list(pub_cr ORDER BY literal, pub_cr NULLS FIRST) AS pub_crs,
       list(literal ORDER BY literal) AS literals,
       count(*) AS num_entries, count(*) AS num_omids, count(DISTINCT literal) AS num_names
FROM stored_publishers WHERE pub_omid IS NOT NULL GROUP BY pub_omid HAVING count(*) > 1
"""


def crossref_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Crossref ID lists shared by multiple rows, with their associated names and OMIDs."""
    return profiling.find_crossref_groups(_stored(spark, data_dir))


CROSSREF_DUPLICATE_GROUPS_SQL = """
SELECT pub_cr, list(entry_id ORDER BY literal, pub_omid NULLS FIRST) AS entry_ids,
       list(pub_omid ORDER BY literal, pub_omid NULLS FIRST) AS pub_omids,
       list(literal ORDER BY literal) AS literals,
       count(*) AS num_entries, count(*) AS num_omids, count(DISTINCT pub_omid) AS distinct_omids
FROM stored_publishers WHERE pub_cr IS NOT NULL GROUP BY pub_cr HAVING count(*) > 1
"""


def name_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical names that have different identifiers, and rank the groups by size."""
    return profiling.name_groups(_stored(spark, data_dir))


_IN_ID_ORDER = "'; ' ORDER BY s.pub_omid NULLS FIRST, s.pub_cr NULLS FIRST"
NAME_DUPLICATE_GROUPS_SQL = f"""
SELECT literal, coalesce(string_agg(s.entry_id, {_IN_ID_ORDER}), '') AS entry_id,
       coalesce(string_agg(s.pub_cr, {_IN_ID_ORDER}), '') AS pub_cr,
       coalesce(string_agg(s.pub_omid, {_IN_ID_ORDER}), '') AS pub_omid,
       count(*) AS num_entries, count(*) AS num_crs,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM stored_publishers s GROUP BY literal HAVING count(*) > 1
"""


def reviewable_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name groups for manual review, excluding empty and CJK names."""
    return profiling.filter_reviewable_name_groups(
        name_duplicate_groups(spark, data_dir)
    )


REVIEWABLE_NAME_GROUPS_SQL = f"""
SELECT * FROM ({NAME_DUPLICATE_GROUPS_SQL}) WHERE literal <> '' AND NOT {sql.IS_CJK}
"""


def name_group_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 groups of identical names for manual review."""
    work_dir = workspace(spark, "name-groups")
    groups = publishers.export_name_groups(
        spark, table_path(data_dir, "stored_publishers"), work_dir
    )
    return review.sample_name_groups(spark, groups, work_dir)


def folded_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored names that differ only in case, accents, punctuation or whitespace."""
    return profiling.find_normalized_name_groups(_stored(spark, data_dir))


FOLDED_NAME_GROUPS_SQL = f"""
SELECT array_to_string({sql.words("literal")}, ' ') AS folded_name,
       count(DISTINCT literal) AS num_names, list_sort(list(DISTINCT literal)) AS literals,
       count(*) AS num_entries, count(DISTINCT pub_omid) AS distinct_omids
FROM stored_publishers WHERE folded_name <> '' GROUP BY folded_name HAVING num_names > 1
"""


def crossref_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual Crossref IDs that map to multiple OMIDs."""
    return profiling.find_crossref_id_conflicts(_stored(spark, data_dir))


CROSSREF_ID_CONFLICTS_SQL = """
SELECT crossref_id, count(*) AS num_entries, count(DISTINCT pub_omid) AS distinct_omids,
       count(DISTINCT literal) AS num_names
FROM (SELECT *, unnest(list_distinct(string_split(pub_cr, '; '))) AS crossref_id
      FROM stored_publishers)
WHERE crossref_id <> '' GROUP BY crossref_id HAVING distinct_omids > 1
"""
