import random

import pytest

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 9)) for i in range(600)]


def prose(seed, n=120, line=12):
    """Invented words in lines."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n)
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n, line))


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes documents from (doc_id, text) rows, with further columns whose names operators might use themselves."""
    def make(rows, parts=3):
        kinds = ("doc_id long, text string, lang string, source string, n_chars long, key string, n long, size string, "
                 "listed string, copies string, part string, block int, _key string, _lines string, label array<int>")
        full = [(k, t, "xx", ["web", "books", None][i % 3], None if t is None else len(t), "k", i, "s", "l", None, "p", 1, "_k", None, [i])
                for i, (k, t) in enumerate(rows)]
        return spark.createDataFrame(full, kinds).repartition(parts)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and short texts, repeated rows, characters of several bytes, and one long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Ünïcode — 漢字 😀 ok"), (6, prose(6)), (6, prose(6)),
            (7, prose(6)), (8, prose(8, 20_000)), (9, "\n\n\n"), (10, "a b c d e"), (11, "A B C D E")]
