"""Small test catalogues. All names and IDs are synthetic, and malformed values are intentional."""

import gzip
import random
import unicodedata
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from colophon.schemas import CATALOGUE
from tests.helpers import make_arrow_table, tar_bytes

NAMES = [
    "",
    " ",
    "Acme Press",
    "ACME PRESS",
    "Press, Acme",
    "Acme Press Acme Press",
    "The Acme Press",
    "Acme Pr. (AP)",
    "Acme Presses",
    "Acme\tPress",
    ' "Acme"\r\nPress\\ ',
    "Zénith Books",
    "Zenith Books",
    "Zenith Book",
    "Z\N{REPLACEMENT CHARACTER}nith Books",
    "COPYRIGHT 1999 Zenith Books",
    "Zenith Books " * 40,
    "A B cd",
    "1234",
    "Издательство Альфа",
    "ИЗДАТЕЛЬСТВО АЛЬФА!",
    "Издательство Альфан",
    "ΕΚΔΟΣΕΙΣ ΩΜΕΓΑ",
    "εκδοσεις ωμεγα",
    "架空出版社\U00020000",
    "架空 出版社\U00020000",
    "\U000323af\U00031350\U000323af",
    "가상출판",
    "สำนักพิมพ์",
]
_ID_BLOCKS = [
    "",
    " [omid:ra/1]",
    " [omid:ra/2 crossref:1]",
    " [crossref:1 crossref:2 omid:ra/3]",
    " [crossref:1,2]",
    " [crossref:;]",
    " [omid:ra/4",
    " [omid:ra/5] [omid:ra/6]",
]
_IDS = [
    None,
    "",
    "omid:",
    "doi:10.1/a",
    "DOI:10.1/A omid:br/{}",
    "omid:br/{} omid:br/0 :x y: a:b:c",
]
_START = datetime(2024, 1, 1)
_SHEET = ",From,Similarity,To,is_duplicated\n0,a,0.9,b, 1\n1,a,NaN,b,1\n"


def write(data_dir, tables):
    """Write a catalogue to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in CATALOGUE.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_records(rng):
    def make_record():
        entries = [rng.choice(NAMES) + rng.choice(_ID_BLOCKS) for _ in range(2)]
        publisher = "; ".join(rng.choices(entries, k=rng.choice([1, 1, 3])))
        delivered_at = _START + timedelta(hours=rng.randrange(0, 200, 10))
        delay_hours = rng.choice([None, 0, 1, 48, 49, -500])
        id_template = rng.choice(_IDS)
        return (
            id_template and id_template.format(rng.randrange(30)),
            *[None] * 4,
            rng.choice([None, "", "book"]),
            rng.choice([None, "Busy House [omid:ra/9]", publisher, publisher]),
            (
                None
                if delay_hours is None
                else delivered_at - timedelta(hours=delay_hours)
            ),
            delivered_at,
        )

    records = [make_record() for _ in range(400)]
    return records + records[:40]


def make_edge_case_tables():
    """Generate tables with nulls, duplicates, ties, boundary values and hard-to-parse text."""
    rng = random.Random(7)
    literals = [unicodedata.normalize("NFKD", name) for name in NAMES]

    def make_entry_id():
        return rng.choice([None, "br/1", "br/2"])

    def make_pub_ids():
        omid = rng.choice([None, "ra/1", "1", *[f"ra/{n}" for n in range(40)]])
        return omid, rng.choice(
            [None] * 12 + ["", "1", "1; 2", "2; 1", "3; 3", "4;5; ", "ra/1"]
        )

    def make_pair():
        a, b = sorted(rng.sample(literals, 2))
        return (
            a,
            rng.choice([0.7, 0.75, 0.849, 0.85, 0.9, 0.95, 1.0]),
            b,
            make_entry_id(),
            make_entry_id(),
        )

    def make_review(review_id):
        a, score, b, *entry_ids = rng.choice(pairs[:30])
        a, b = rng.choice([(a, b)] * 4 + [(b, a), (None, b), (a, a)])
        score = rng.choice([score] * 6 + [None, 912.0, 1.005, float("nan")])
        verdict = rng.choice([0, 1, 1, 2, None])
        split = rng.choice(["validation", "test", None])
        return (
            review_id,
            a,
            score,
            b,
            *entry_ids,
            verdict,
            split,
            _START + timedelta(review_id % 3),
        )

    pairs = [make_pair() for _ in range(60)]
    stored = dict.fromkeys(
        (rng.choice(literals[::2] + literals[19:]), *make_pub_ids()) for _ in range(70)
    )
    vectors = np.zeros((len(literals), 384))
    vectors[:, :2] = np.random.default_rng(7).integers(0, 4, (len(literals), 2)) / 8
    labels = [-1, 0, 0, 0, 0, 0, 0, 0, 0, -1, -1, -1, -1, -1, 3, 3, 3, 4, 5] + [9] * 10
    csv_text = "id,publisher\n" + "".join(
        f"omid:br/{n},{NAMES[n]}\n" for n in (2, 3, 6, 8, 11, 12)
    )
    archive = tar_bytes([("a.csv", csv_text.encode()), ("b.csv", b"")])
    return {
        "dump_records": _generate_records(rng),
        "dump_archives": [
            (archive_id, "same.tar", _START, payload)
            for archive_id, payload in enumerate(
                [archive, gzip.compress(archive), b"", b"x"], -1
            )
        ],
        "dump_files": [
            (1, "../a.csv", _START, csv_text.encode()),
            (2, "../a.csv", _START, b""),
        ],
        "stored_publishers": [(make_entry_id(), *row) for row in stored],
        "name_vectors": list(zip(literals, vectors.tolist()))[:-1],
        "clustered_names": [
            (make_entry_id(), name, *make_pub_ids(), label)
            for name, label in zip(literals, labels, strict=True)
            if name != "Acme Presses"
        ],
        "scored_pairs": pairs + pairs[:10],
        "judged_pairs": [make_review(review_id) for review_id in range(200)],
        "review_sheets": [(1, "a.csv", _START, _SHEET), (2, "a.csv", _START, "")],
    }
