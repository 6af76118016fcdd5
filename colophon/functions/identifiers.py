"""Parse identifier lists and publisher entries such as ``Name [crossref:7 omid:ra/1]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field syntax of the metadata dump. (?U) makes \w and \s Unicode-aware.
SEPARATOR = "; "
ENTRY_ID_PATTERN = r"(?U)omid:(\S+)"
ID_BLOCK_PATTERN = r"(?U)\[\w+:[^\]]+\]"
OMID_PATTERN = r"(?U)omid:([^\]\s]+)"
CROSSREF_PATTERN = r"(?U)crossref:([^\]\s]+)"
STRICT_CROSSREF_PATTERN = r"(?U)crossref:([^\]\s;,]+)"
NAME_TRIM_CHARS = " [];"


def entry_id(identifiers: Column | str) -> Column:
    """Extract the publication's first ``omid:`` value, or null if absent."""
    return F.nullif(F.regexp_extract(identifiers, ENTRY_ID_PATTERN, 1), F.lit(""))


def extract_external_ids(identifiers: Column | str) -> Column:
    """Extract all non-OMID ``scheme:value`` identifiers, such as DOIs, in lowercase."""
    return F.regexp_extract_all(
        F.lower(identifiers), F.lit(r"(?U)(?<!\S)(?!omid:)[^\s:]+:\S+"), 0
    )


def extract_first_entry(publisher: Column | str) -> Column:
    """Extract the first entry from a record's publisher list."""
    return F.substring_index(publisher, SEPARATOR, 1)


def extract_id_block(entry: Column | str) -> Column:
    """Extract the entry's first bracketed identifier block, or null if absent."""
    return F.regexp_substr(entry, F.lit(ID_BLOCK_PATTERN))


def extract_name(entry: Column | str) -> Column:
    """Extract the name by removing the first identifier block and trimming the result."""
    # The capture group consumes the rest of the string, so later blocks are preserved.
    return F.btrim(
        F.regexp_replace(entry, f"{ID_BLOCK_PATTERN}(?s)(.*)", "$1"),
        F.lit(NAME_TRIM_CHARS),
    )


def extract_omid(id_block: Column | str) -> Column:
    """Extract the block's first ``omid:`` value, or null if absent."""
    return F.nullif(F.regexp_extract(id_block, OMID_PATTERN, 1), F.lit(""))


def replace_omid(entry: Column | str, omid: Column | str) -> Column:
    """Replace the entry's OMID with ``omid``. Returns null if either is missing."""
    id_block = extract_id_block(entry)
    old_omid, scheme = extract_omid(id_block), "omid:"
    position = (
        F.instr(entry, id_block)
        - 1
        + F.instr(id_block, F.concat(F.lit(scheme), old_omid))
        + len(scheme)
    )
    return F.when(
        F.isnotnull(omid), F.overlay(entry, omid, position, F.length(old_omid))
    )


def extract_crossref_list(id_block: Column | str, strict: bool = False) -> Column:
    """Extract the block's ``crossref:`` values as a delimited string, or null if absent.

    With ``strict``, a comma or semicolon also terminates a value.
    """
    crossref_ids = F.regexp_extract_all(
        id_block, F.lit(STRICT_CROSSREF_PATTERN if strict else CROSSREF_PATTERN), 1
    )
    return F.nullif(F.array_join(crossref_ids, SEPARATOR), F.lit(""))


def split_crossref_ids(crossref_list: Column | str) -> Column:
    """Split a delimited Crossref list into distinct, non-empty IDs."""
    return F.array_remove(F.array_distinct(F.split(crossref_list, SEPARATOR)), "")
