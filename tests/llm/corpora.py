"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key size draw rate copies digest node group shard slot part copy score guess secrets changed cut spans "
    "found n_words signature root nth block turns vector rank fingerprint _words a.b"
).split()

_SYLLABLES = {
    "en": "the th ing er and ou tion wh st ly".split(),
    "de": "sch ung ein ich ü keit ge tz ö der".split(),
    "el": "κα τα ος νο λο γι πο ει με ρα".split(),
}


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, lang="en"):
    """Generate words from random syllables. Texts with different seeds share almost no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text(2, 70, "de"), "de", "web"),
    (2, generate_text(1, 120), None, None),
    (None, generate_text(3, 90), "en", "books"),
    (None, generate_text(1, 120), "en", "books"),
    (None, None, None, None),
    (3, None, "en", "books"),
    (4, "", "en", "books"),
    (5, " \t\r\n\x0b\x0c ", "de", None),
    (6, "12 34 !!", "en", ""),
    (-7, "word", "en", "web"),
    (8, "a b \U0001f600 é \x00 İstanbul <|endoftext|> it's", "en", "web"),
    (2**63 - 1, generate_text(4, 150_000), "en", "long"),
    (10, "x" * 300_000, "en", "long"),
    (11, "la " * 400, "en", "web"),
    (12, "\n" + "la\t" * 60, "en", "web"),
]


def documents(spark, rows, clashing=False):
    """Build a `(doc_id, text, lang, source)` DataFrame with three partitions. Omitted values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return make_df(spark, table, clashing)


def make_df(spark, table, clashing=False):
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_sample_rows(sample, table_name):
    return pq.read_table(f"{sample.folder}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir, table_name):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(sql).fetchall()
