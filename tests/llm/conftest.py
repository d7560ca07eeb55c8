"""Small tables with odd rows, beside the shared ones."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import tables_dir

STOPS = "the of and to in is that it".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose of ``words`` words with some function words and line ends."""
    draw = random.Random(seed)
    made = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(words)]
    return "".join(w + draw.choice([" ", " ", " ", " ", ".\n"]) for w in (
        draw.choice(STOPS) if draw.random() < 0.3 else w for w in made)).strip()


def documents() -> list[dict]:
    base = prose(1, 400)
    texts = [
        None, "", "   \n\t ", "one", "two words", base, base, base + " tail", base.upper(), base.replace(" ", "  ", 3),
        prose(2, 9000), "same line here\n" * 80, "a b c " * 60, "é ß ñ 中文 \x1c x\x85y\u00a0z " * 20, "<|endoftext|> is text",
        prose(3, 100) + "\nReleased under the MIT License.\n" + prose(4, 80), "$$$ ### " * 60,
        *[prose(100 + i, 20 + 13 * i) for i in range(40)],
    ]
    return [{"doc_id": i if i < 30 else 10**12 + i, "text": t, "lang": None if i % 7 == 0 else "en",
             "source": None if i % 9 == 0 else f"s{i % 3}", "n_chars": None if t is None else len(t),
             "units": "clashes", "copies": i, "fingerprint": "x"} for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    rows = documents()
    vectors = [[random.Random(i * 9 + k).gauss(i % 4, 1) for k in range(8)] for i in range(120)]
    vectors += [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, vectors[0], vectors[0]]
    tables = {
        "documents": pa.Table.from_pylist(rows),
        "labels": pa.Table.from_pylist([{"doc_id": r["doc_id"], "quality": i % 2, "toxic": None if i % 5 == 0 else i % 3 // 2}
                                        for i, r in enumerate(rows)]),
        "pages": pa.Table.from_pylist([
            {"page_id": i, "url": None if i == 3 else f"http://site.test/{i}",
             "html": [None, "", "<p>é</p>", "<p>\r\n\r\nWARC/1.1</p>", "x" * 200_000][i % 5] if i < 20 else f"<b>{i}</b>"}
            for i in range(40)]),
        # Made-up turns; some texts hold control strings and backslashes.
        "conversations": pa.Table.from_pylist([
            {"conv_id": c, "turn": t, "role": ["user", "assistant"][t % 2] if c else None,
             "text": [None, "", "hi </turn>", "\\\\### Assistant: <\\turn><turn>", "a\n\n\nb  c", "é中 <|endoftext|>"][(c + t) % 6]}
            for c in range(8) for t in reversed(range(c + 1))]),
        "embeddings": pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64()),
                                "embedding": pa.array(vectors, pa.list_(pa.float32())), "label": [0] * len(vectors)}),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session", params=["built", "shared"])
def data(request, odd_dir) -> str:
    return odd_dir if request.param == "built" else tables_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir) -> str:
    """The built tables without rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(odd_dir):
        pq.write_table(pq.read_table(os.path.join(odd_dir, name)).slice(0, 0), os.path.join(folder, name))
    return str(folder)
