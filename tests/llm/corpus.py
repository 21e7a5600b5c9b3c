"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row rows table key size score terms ids decoded findings x n_words n_lines kept outliers host "
    "path rule verdict labels node component_id digest_high text_hash copies shard origin taken"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\u00a0b \x00 \u2028 😀 İ\u212a É\r\n\r\nÉ",
    "\n\nx\n\nx\n",
]


def prose(seed, n_words):
    """Generate a reproducible list of ``n_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = "ba be ko ku ma mi na no ra ri va ve zo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(prose(seed, n_words))


def replace_random_words(words, n_replacements, seed):
    """Join ``words`` into a text, replacing ``n_replacements`` of them at random positions."""
    positions = set(random.Random(seed).sample(range(len(words)), n_replacements))
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(words)
    )


def extract_words(doc_text):
    return re.findall(r"[^\x20\x09-\x0D]+", doc_text or "")


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, ...)`` rows and add conflicting columns."""
    return with_conflicting_columns(create_df(spark, TABLE_SCHEMAS["documents"], rows))


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def reference_component_ids(ids, edges):
    """Map each id to the minimum id in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
