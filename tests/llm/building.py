"""Builders for small corpora. All words, toxic terms and chat turns in the tests are synthetic."""

import random
import re
import string
from itertools import combinations

from pyspark.sql.functions import col, lit

from airtrace.schemas import BIGINT, INT, STRING, schema
from tests.building import make_df
from tests.comparing import connect, brute_force_components

DOCUMENT = schema(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
LABEL = schema(doc_id=BIGINT, label=INT)
LABELS = schema(doc_id=BIGINT, quality=INT, toxic=INT)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    band block count cut digest fold kept key label line lines lot node offset part position rank
    row rule score size start term verdict weight
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    a + b for a in ("b", "d", "f", "l", "m", "n", "r", "s", "t", "st") for b in "aeiou"
]


def random_words(seed, count):
    """Generate pronounceable words, with short words recurring more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def replace_random_words(words, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(_SYLLABLES).upper() + "x"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from texts (auto-numbered) or (doc_id, text[, source]) tuples."""
    return with_conflicting_columns(make_df(spark, document_rows(rows), DOCUMENT))


def document_rows(rows):
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows_with_ids
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def reference_shingles(text):
    words = reference_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts, threshold_pct):
    """Map each key to the smallest key in its cluster, using all-pairs Jaccard similarity."""
    shingles = {key: reference_shingles(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    cluster_ids = {
        key: min(cluster)
        for cluster in brute_force_components(edges)
        for key in cluster
    }
    return {key: cluster_ids.get(key, key) for key in texts}


def collect_scores(spark, model, texts):
    scored = documents(spark, texts).select(model.score(col("text")))
    return [score for (score,) in scored.collect()]


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
