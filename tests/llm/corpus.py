"""Small test corpora and helpers. All texts, including the edge cases, are synthetic."""

import random
import re

import pyarrow as pa

LAYOUT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "slot",
    "size",
    "node",
    "group",
    "score",
    "spans",
    "kept",
    "verdict",
    "role",
    "edit",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "  two  Words\n",
    "no\xa0break space\x1cand\x85more ",
    "12 34 !? \0",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301",
    "日本語のテキスト 😀😀 👩\u200d👩\u200d👧",
    "it's we'LL 'd '' <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "line\nline\n\nline\r\nline\n \n ",
    "a a a a a a a a",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    seed,
    word_count,
    syllables=(
        "ka",
        "lo",
        "mi",
        "tru",
        "sen",
        "ba",
        "dor",
        "fi",
        "gu",
        "ne",
        "pla",
        "vo",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def make_edge_case_rows(first_id=9000):
    """Build rows covering edge-case texts, a very long text, null ids, a duplicate id and a duplicate row."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 60_000)]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id - 2, generate_text("twice", 70))
    return [
        *rows,
        (None, generate_text("nameless", 60)),
        (None, None),
        (first_id + 3, generate_text("same id", 60)),
        duplicate_row,
        duplicate_row,
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    table = pa.Table.from_pylist([dict(zip(LAYOUT.names, row)) for row in rows], LAYOUT)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def collect_columns(df, *columns):
    return sort_rows(df.select(*columns).collect())


def assert_preserves_columns(result_df, input_df):
    """Assert that a transform preserved the input schema and pass-through values, and return the collected rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def min_component_ids(ids, edges):
    """Return the smallest id (nulls last) in each node's connected component. ``edges`` are index pairs into ``ids``."""
    parent = list(range(len(ids)))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        parent[find(src)] = find(dst)
    min_id_by_root = {}
    for node in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0)):
        min_id_by_root.setdefault(find(node), ids[node])
    return [min_id_by_root[find(node)] for node in range(len(ids))]
