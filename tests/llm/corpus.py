"""A small test corpus of edge cases. All data, including PII, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row size draw copies budget words failures fingerprint identity turn node key cell variant count
    features label score spans digest payload trip
""".split()

_DOCUMENT_SCHEMA = pa.struct(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_SYLLABLES = "an er th in on re ou ed ti es é ñ ü st ea or".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = generate_prose(seed, 60).split()
    styles = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        words[:1] * 60,
    ]
    return " ".join(styles[seed % 3])


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return edge-case documents as ``(doc_id, text, source)`` tuples."""
    shared_passage = generate_prose(100, 30)
    texts = [
        *(generate_prose(seed, 20 + 9 * seed) for seed in range(24)),
        *(
            f"{generate_prose(200 + seed, 15)} {shared_passage} {generate_prose(300 + seed, 15)}"
            for seed in range(6)
        ),
        *map(junk, range(6)),
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "Two words",
            "ONE",
            "a b c d e a b c d e",
            "x\nx\n\n \n \nx\ny",
        ),
        "no\xa0break em\u0085next\x1cfile  double  \n spaces 😀 漢字 it's <|endoftext|> we'll\x00 ",
        *(
            generate_prose(5, 65),
            generate_prose(23, 227) + " Extra.",
            generate_prose(23, 227).upper(),
        ),
        *(generate_prose(999, 30_000), "a" * 3000, "ab " * 2000, "a" * 70),
        f"{generate_prose(400, 40)} mail ann.b@mail.example.org or +1 (202) 555-0143 from 192.0.2.7 {generate_prose(401, 40)}",
    ]
    sources = ["web", "web", "books", "Zines", None, "web", "émigré"]
    rows = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    duplicates = [
        rows[3],
        rows[3],
        (7, generate_prose(500, 40), "web"),
        (7, generate_prose(2, 38), "web"),
        (-5, shared_passage, "web"),
    ]
    return [
        *rows,
        *duplicates,
        (None, generate_prose(4, 56), "web"),
        (None, generate_prose(600, 30), None),
        (900, None, "wordless"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``rows``, adding columns that collide with internal column names."""
    docs = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _DOCUMENT_SCHEMA))
    )
    return with_clashing_columns(
        docs.withColumns(
            {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CLASHING_COLUMNS
            if name not in df.columns
        }
    )


def reference_components(edges) -> dict:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return components
