"""Brute-force reference implementations used to verify the Spark jobs."""

import gzip
import math
import re
import unicodedata
import zlib
from collections import Counter
from decimal import Decimal

import numpy as np


def parse_publisher(publisher):
    entry = publisher.split("; ")[0]
    match = re.search(r"\[\w+:[^\]]+\]", entry)
    block = match[0] if match else ""
    literal = unicodedata.normalize("NFKD", entry.replace(block, "", 1).strip(" [];"))
    omids, crossrefs = (
        re.findall(rf"{kind}:([^\]\s]+)", block) for kind in ("omid", "crossref")
    )
    return literal, omids[0] if omids else None, "; ".join(crossrefs) or None


def entry_id(identifiers):
    match = re.search(r"omid:(\S+)", identifiers or "")
    return match and match[1]


def split_csv(text):
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!"))((?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)'
    )
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        if not (match := field_pattern.match(text, pos)):
            return None
        quoted, plain, delimiter = match.groups()
        fields.append(
            (plain or None) if quoted is None else quoted.replace('""', '"') + plain
        )
        pos = match.end()
        if delimiter != ",":
            records = records + [fields] * (fields != [None])
            fields = []
    return records


def validate_csv(content):
    """Return a dump file's validation status and, if it is valid, its records as dictionaries."""
    try:
        content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
        records = split_csv(content.decode("utf-8-sig"))
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return "malformed", []
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", []
    if len(records) < 2:
        return "empty", []
    if not {"id", "publisher"} <= set(records[0]):
        return "missing_column", []
    return "ok", [
        dict(reversed(list(zip(records[0], record)))) for record in records[1:]
    ]


def tokenize_name(name):
    return re.sub("[^a-z0-9 ]", "", name.lower()).split()


def grams(name):
    return Counter(
        word[i : i + 3] for word in tokenize_name(name) for i in range(len(word) - 2)
    )


def cosine_similarities(queries, corpus):
    """Compute TF-IDF cosine similarities between queries and corpus names, to nine decimals.

    Self-pairs and pairs with no shared trigram are omitted.
    """
    doc_freqs = Counter(gram for name in corpus for gram in grams(name))
    vectors = {}
    for name in {*queries, *corpus}:
        weights = {
            gram: count * (1 + math.log((1 + len(corpus)) / (1 + doc_freqs[gram])))
            for gram, count in grams(name).items()
        }
        vectors[name] = {
            gram: w / math.hypot(*weights.values()) for gram, w in weights.items()
        }
    return {
        (query, doc): round(
            sum(vectors[query][gram] * vectors[doc][gram] for gram in shared), 9
        )
        for query in queries
        for doc in corpus
        if query != doc and (shared := vectors[query].keys() & vectors[doc].keys())
    }


def round_similarity(cosine):
    return float(round(Decimal(str(cosine)), 3))


def best_matches(queries, corpus):
    ranked = sorted(
        cosine_similarities(queries, corpus).items(),
        key=lambda item: (-item[1], item[0]),
    )
    return {
        query: (match, round_similarity(cosine))
        for (query, match), cosine in reversed(ranked)
    }


def similar_pairs(names, threshold):
    scored = (
        (*pair, round_similarity(cosine))
        for pair, cosine in cosine_similarities(names, names).items()
    )
    return {pair for pair in scored if pair[0] < pair[1] and pair[2] >= threshold}


def components(edges):
    """Return the connected components as sets of nodes."""
    groups = {}
    for edge in edges:
        smaller, larger = sorted(
            (groups.setdefault(node, {node}) for node in edge), key=len
        )
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(group)
        for group in {id(group): group for group in groups.values()}.values()
    }


def pairwise_distances(matrix):
    """Return the Euclidean distance matrix between rows, with infinity on the diagonal."""
    matrix = np.asarray(matrix, np.float32).astype(np.float64)
    distances = np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])
    np.fill_diagonal(distances, np.inf)
    return distances


def mutual_reachability(distances, min_samples=5):
    core_distances = np.sort(distances, axis=1)[
        :, min(min_samples, len(distances) - 1) - 1
    ]
    return np.maximum(distances, np.maximum.outer(core_distances, core_distances))


def spanning_tree(weights):
    """Return the edges ``(a, b, weight)`` of a minimum spanning tree, using Prim's algorithm."""
    edges, in_tree = [], np.arange(len(weights)) == 0
    min_weights = weights[0].copy()
    parents = np.zeros(len(weights), int)
    while not in_tree.all():
        node = int(np.where(in_tree, np.inf, min_weights).argmin())
        edges.append((*sorted((int(parents[node]), node)), float(min_weights[node])))
        in_tree[node] = True
        parents[weights[node] < min_weights] = node
        min_weights = np.minimum(min_weights, weights[node])
    return edges


def hdbscan(tree, min_size, selection):
    """Compute textbook HDBSCAN labels by repeatedly removing the tree's maximum-weight edges."""

    def select_clusters(nodes, edges, birth_density):
        """Return a cluster's stability, its selected descendants' total, and those descendants."""
        stability = 0.0
        while True:
            max_weight = max(weight for _, _, weight in edges)
            density = 1 / max(max_weight, 1e-9)
            edges = [edge for edge in edges if edge[2] < max_weight]
            children = [
                c for c in components(e[:2] for e in edges) if len(c) >= min_size
            ]
            remaining = children[0] if len(children) == 1 else ()
            stability += (len(nodes) - len(remaining)) * (density - birth_density)
            if not remaining:
                break
            nodes, edges = remaining, [edge for edge in edges if edge[0] in remaining]
        total, selected = 0.0, []
        for child in children:
            score, subtotal, subclusters = select_clusters(
                child, [e for e in edges if e[0] in child], density
            )
            select_child = not subclusters or (selection == "eom" and score >= subtotal)
            total += score if select_child else subtotal
            selected += [child] if select_child else subclusters
        return stability, total, selected

    labels = np.full(len(tree) + 1, -1)
    for label, cluster in enumerate(select_clusters(range(len(labels)), tree, 0.0)[2]):
        labels[list(cluster)] = label
    return labels


def labels_to_clusters(labels):
    return {frozenset(np.flatnonzero(labels == label)) for label in set(labels) - {-1}}


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index, treating each noise point as a singleton cluster."""

    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    shared_pairs = count_pairs(
        (a, b) for a, b in zip(labels_a, labels_b) if min(a, b) >= 0
    )
    pairs_a = count_pairs(labels_a[labels_a >= 0])
    pairs_b = count_pairs(labels_b[labels_b >= 0])
    expected = pairs_a * pairs_b / math.comb(len(labels_a), 2)
    return (shared_pairs - expected) / ((pairs_a + pairs_b) / 2 - expected)


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
