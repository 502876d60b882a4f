"""Small documents, made up for these tests, with odd rows among them."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _key int"


def sentence(seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


def rows() -> list[tuple]:
    passage = sentence(99, 90)
    texts = [sentence(n) for n in range(30)]
    texts += [texts[0]] * 5 + [texts[1]] * 2
    texts += [f"{sentence(1000 + n)} {passage} {sentence(2000 + n)}" for n in range(6)]
    texts += [texts[2] + " end", "New " + texts[2], texts[3].upper()]
    texts += [None, None, "", " \t\n", "one", "One", "two words", "ab" * 900, sentence(7, 9000), "é ñ 日本 <|endoftext|>  x"]
    found = [(n, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, 1, "x", n) for n, t in enumerate(texts)]
    return found + [found[0], found[4]]  # rows that repeat as a whole


@pytest.fixture(scope="session")
def odd_rows():
    return rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
