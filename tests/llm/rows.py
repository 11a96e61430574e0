"""Small made-up documents with the cases every operator must handle."""

from __future__ import annotations

import random
import tempfile

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, start int"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(count)]


def odd_texts() -> dict[int | None, str | None]:
    line = "a line of more than twenty characters"
    return {
        1: None,
        2: "",
        3: " \t\n ",
        4: "1234 %%% 5678",
        5: " ".join(words(1, 9000)),
        6: f"{line}\nonly here, in the sixth document",
        7: f"  {line.upper()}\t\nshort\nshort",
        8: f"{line}\r\n{line}",
        9: " ".join(words(2, 300)),
        10: " ".join(words(2, 300)),
        11: " ".join([*words(2, 300)[:-10], *words(3, 10)]),
        12: "two words",
        13: "Two  words",
        14: "<|endoftext|> é\x1c\x85 　 it's  ''s 123abc \U0001f600",
        15: "x\u00b23 \u0130, e\u0301. don't 'S 12ab_cd3 \u00bd\u216b! a\u0300\u0323b",
        16: "It's 3rd, _x_ (the) caf\u00e9's \u4e00\u4e8c \u0661\u0662 !!'t 'tis we'RE\n\n  end. ",
        None: "a row without an id",
    }


def documents(spark, texts=None):
    """The texts as ``documents``, with further columns whose names operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "en", "here", len(t or ""), "extra", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-")
