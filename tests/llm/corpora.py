"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tallyloom.llm.corpus import resolve_tokenizer_path
from tallyloom.sources.tables import table_path
from tests.comparison import assert_same_rows

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row data digest serial kept words n_words rejected_by shard slot order length offset ids "
    "node label salt host rule content cut ranges repeat a.b"
).split()


def generate_text(words: int, seed: int) -> str:
    """Generate multiline text from random pseudo-words, including non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ké lö mar nen or put ras sil tü van".split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        word + rng.choice([" "] * 9 + [".\n"]) for word in random_words
    ).rstrip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with randomly selected words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text) rows with nulls, ties, duplicate rows, long texts and a hot key."""
    passage = generate_text(90, 1)
    base_text = generate_text(400, 2)
    hot_text = generate_text(80, 3)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "one",
            "nul\x00in it",
            "it's  <|endoftext|>'ll 42\n\n x",
        ),
        *(
            "漢字かな 😀\u00a0\u2003 x e\u0301, İ. ΟΔΟΣ",
            "é" * 900,
            "a" * 400,
            "ab" * 9000,
        ),
        *(
            base_text,
            base_text.replace(" ", " \t"),
            f" {base_text}",
            replace_random_words(base_text, 2, 4),
            replace_random_words(base_text, 60, 5),
        ),
        *(
            generate_text(30_000, 6),
            f"{generate_text(99, 7)}\n" * 3,
            generate_text(50, 8).upper(),
            "x | " * 6 + passage,
        ),
        "".join(f"{word} " * 4 for word in generate_text(9, 13).split()),
        *(
            f"{generate_text(100, 20 + n)}{'äöü'[n % 3]}{passage}{'àáâ'[n % 3]}"
            for n in range(12)
        ),
        *[hot_text] * 25,
    ]
    duplicate_row = (2**40, generate_text(120, 9))
    return [
        *enumerate(texts, 100),
        *(
            duplicate_row,
            duplicate_row,
            (None, base_text),
            (None, generate_text(70, 10)),
            (None, None),
        ),
        *((-7, generate_text(75, 11)), (-7, generate_text(85, 12))),
    ]


def make_edge_case_pages() -> list[tuple]:
    """Build (page_id, url, html) rows with nulls, duplicate rows, a hot URL and a hot payload."""
    urls = [
        *(
            None,
            "",
            "no scheme",
            "://",
            "http://NET",
            "http://net/",
            "http://internet/x",
        ),
        *(
            "https://WWW.Example.NET/en/1?x=/de/#y",
            "http://example.net/en",
            "http://a.net?/en/",
        ),
        *(
            "http://example.com/de/",
            "http://badexample.com/de/",
            "http://example.com:80/de/",
        ),
        *("ftp://a.org/fr/http://b.net/", "http://É.org/FR/", "http://a..net/ b\r\nc"),
        f"http://{'a.' * 900}example.net/en/{'x' * 3000}",
        *["http://hot.example.net/"] * 12,
    ]
    htmls = [
        None,
        "",
        "<p>é</p>",
        "a\r\n\r\nWARC/1.1\r\n",
        generate_text(20_000, 1),
        *["<p>hot</p>"] * 2,
    ]
    pages = [
        (n, url, htmls[n % 7] if n % 3 else generate_text(9, n))
        for n, url in enumerate(urls)
    ]
    duplicate_row = (2**40, "http://twin.org/", "<p>twin</p>")
    return [
        *pages,
        duplicate_row,
        duplicate_row,
        (None, "http://a.org/", "<p>hot</p>"),
        (None, None, "alone"),
    ]


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def write_corpus(data_dir: Path, documents: list[tuple], pages: list[tuple]) -> str:
    """Write the documents and pages tables, adding CONFLICTING_COLUMNS. Return the directory."""
    documents_table = _table(documents, doc_id=pa.int64(), text=pa.string())
    pq.write_table(documents_table, table_path(data_dir, "documents"))
    pages_table = _table(pages, page_id=pa.int64(), url=pa.string(), html=pa.string())
    pq.write_table(pages_table, table_path(data_dir, "pages"))
    return str(data_dir)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table as a list of row tuples."""
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_document_texts(data_dir: str) -> list[tuple]:
    """Read (doc_id, text) rows, replacing null text with an empty string."""
    return [
        (i, text or "")
        for i, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a reference tokenizer using the `tokenizers` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the columns and rows of a DuckDB query over the corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, name)).select(
                "COLUMNS('^(doc_id|text|page_id|url|html)$')"
            ).create_view(name)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
