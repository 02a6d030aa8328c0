"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "size",
    "key",
    "score",
    "kept",
    "length",
    "repeats",
    "passages",
    "_word",
    "a.b c",
)


def create_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang]) rows or an id-to-text mapping, adding `CONFLICTING_COLUMNS`."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(words(seed, count))


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, a duplicate row, conflicting texts, and null ids."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\r\n"),
        (-4, None),
        (-5, random_text("long", 30_000)),
        (2**62, random_text("long", 30_000)),
        (-6, random_text("twice", 60)),
        (-6, random_text("twice", 60)),
        (-7, "a lesser text"),
        (-7, "the greater text \U0001f30d 世界 \x00"),
        (-7, None),
        (None, random_text("twice", 60)),
        (None, None),
    ]


def get_texts_by_id(rows):
    """Deduplicate rows by non-null id, keeping the lexicographically greatest text. The result is sorted by id."""
    texts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def shingles(text, width=5):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def connected_components(sets_by_id, threshold_percent):
    """Link sets by all-pairs Jaccard similarity and map each id to the smallest id in its connected component."""
    labels = {set_id: set_id for set_id in sets_by_id}
    for a, set_a in sets_by_id.items():
        for b, set_b in sets_by_id.items():
            if (
                labels[a] != labels[b]
                and set_a
                and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
            ):
                new_label, old_label = sorted([labels[a], labels[b]])
                labels = {
                    set_id: new_label if label == old_label else label
                    for set_id, label in labels.items()
                }
    return labels


def edit_distances(pattern, text, anywhere=False):
    """Return the last row of the Levenshtein matrix. With `anywhere`, a match may start at any position in `text`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(rng, items, num_edits, vocabulary):
    """Return a copy of `items` with `num_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randint(0, len(items))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(
            vocabulary, k=num_inserted
        )
    return items


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
