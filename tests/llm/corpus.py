"""Small test corpora. All text, including the malformed text, is synthetic."""

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Each synthetic language has its own distinct set of syllables.
SYLLABLES = {
    "ka": ["ka", "ki", "ta", "to", "mu", "ra", "shi", "no"],
    "lö": ["ö", "sch", "ung", "ei", "ber", "zü", "ch", "en"],
    "su": ["ssa", "llä", "uu", "inen", "ai", "vä", "kk", "y"],
}
_WORDS = {
    lang: [*map("".join, product(parts, repeat=3))] for lang, parts in SYLLABLES.items()
}

# Every corpus includes extra columns whose names collide with those the operators create.
CONFLICTING_COLUMNS = (
    "block category content count digest document id ids item kept lang_pred language length "
    "licenses node offset pair part piece rank rows salt score seed sequence_id Shard size spans "
    "start stays text_hash vertex words dotted.name"
).split()


def words(seed: object, count: int, lang: str = "ka") -> list[str]:
    return random.Random(str(seed)).choices(_WORDS[lang], k=count)


def generate_text(seed: object, count: int, lang: str = "ka") -> str:
    return " ".join(words(seed, count, lang))


LONG_TEXT = generate_text("long", 60_000)

# (doc_id, text) rows covering nulls, blank text, unusual characters, very long text and duplicates.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "12 + 34"),
    (-5, "\ufeffÉ\u00a0中文 😀▁x\x00 <|endoftext|> <s> <0x41>"),
    (-6, LONG_TEXT),
    (-7, "ka" * 5_000),
    (-8, "kakita tomura"),
    (-8, "kakita tomura"),
    (-9, "one id"),
    (-9, "two texts"),
    (None, "kakita  tomura"),
    (None, None),
    (2**63 - 1, " Kakita\ttomura "),
]


def write_documents(data_dir: Path, rows: Iterable[tuple], files: int = 3) -> str:
    """Write ``(doc_id, text[, lang])`` rows as the ``documents`` table in ``data_dir``."""
    rows = [(*row, None)[:3] for row in rows]
    ids, texts, langs = zip(*rows) if rows else ((), (), ())
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs, pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
            **dict.fromkeys(
                CONFLICTING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
            ),
        }
    )
    (data_dir / "documents.parquet").mkdir(parents=True)
    for file_index in range(files):
        indices = pa.array(range(file_index, len(rows), files), pa.int64())
        pq.write_table(
            table.take(indices), data_dir / f"documents.parquet/{file_index}.parquet"
        )
    return str(data_dir)


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for each document in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def nulls_last(value: object) -> tuple:
    return value is None, value
