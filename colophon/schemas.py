"""Declared schemas of the tables that the jobs read and write.

An *entry id* (``br/...``) identifies a publication, an *OMID* (``ra/...``) identifies a publisher's
catalogue entry, and a *literal* is a cleaned publisher name.
"""

NOISE = -1
PUBLISHER_KEY = ("literal", "pub_omid", "pub_cr")
PAIR_KEY = ("name_from", "name_to")
PAIR_COLUMNS = ("name_from", "similarity", "name_to", "entry_id_from", "entry_id_to")

DUMP_RECORDS = (
    "id string, title string, author string, venue string, pub_date string, "
    "resource_type string, publisher string, updated_at timestamp_ntz, delivered_at timestamp_ntz"
)
RAW = "entry_id string, publisher string"
PUBLISHERS = "entry_id string, literal string, pub_omid string, pub_cr string"
LABELLED_NAMES = f"{PUBLISHERS}, label bigint"
MERGES = "pub_omid string, merged_into string"
VECTORS = "literal string, embedding array<float>"
PAIRS = "name_from string, similarity double, name_to string, entry_id_from string, entry_id_to string"
JUDGED_PAIRS = f"review_id bigint, {PAIRS}, is_duplicated int, split string, judged_at timestamp_ntz"
NAME_GROUPS = (
    "literal string, entry_id string, pub_cr string, pub_omid string, "
    "num_entries bigint, num_crs bigint, size_rank bigint"
)

_DELIVERY = "file_name string, received_at timestamp_ntz"
CATALOGUE = {
    "dump_records": DUMP_RECORDS,
    "dump_archives": f"archive_id bigint, {_DELIVERY}, payload binary",
    "dump_files": f"file_id bigint, {_DELIVERY}, payload binary",
    "stored_publishers": PUBLISHERS,
    "name_vectors": VECTORS,
    "clustered_names": LABELLED_NAMES,
    "scored_pairs": PAIRS,
    "judged_pairs": JUDGED_PAIRS,
    "review_sheets": f"sheet_id bigint, {_DELIVERY}, csv_text string",
}
