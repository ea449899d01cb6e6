"""Made-up documents and embeddings for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = ["ab", "Ab", "c", "déf", "g#h", "|", "iß", " ", "𝒳y", "end.", "ab,"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_texts(seed: int, count: int = 60, longest: int = 60) -> list[str | None]:
    """Texts from few words, so that passages repeat within and across them."""
    draw = random.Random(seed)
    passages = [[draw.choice(WORDS) for _ in range(draw.randint(3, 25))] for _ in range(12)]
    texts: list[str | None] = [None, "", " \t\n ", "one", "\x0b a \x0c b\r\n c "]
    while len(texts) < count:
        words: list[str] = []
        while len(words) < draw.randint(1, longest):
            words += draw.choice(passages) if draw.random() < 0.6 else [draw.choice(WORDS)]
        texts.append("".join(w + draw.choice([" ", " ", "\n", "  ", "\t"]) for w in words))
    texts += [texts[7], texts[8], texts[7]]
    return texts


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None, langs: list[str | None] | None = None):
    """A documents table whose ids are the places in ``texts``."""
    rows = [
        (i, text, (langs or ["en"] * len(texts))[i], (sources or ["web"] * len(texts))[i], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def components(nodes, linked) -> dict:
    """The smallest node reachable from each node through pairs for which ``linked`` holds."""
    nodes = sorted(nodes)
    root = {}
    for node in nodes:
        if node in root:
            continue
        root[node], queue = node, [node]
        while queue:
            a = queue.pop()
            for b in nodes:
                if b not in root and linked(a, b):
                    root[b] = node
                    queue.append(b)
    return root
