"""Small tables of awkward documents, made up for the tests."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use inside, which a table of documents may have too.
CLASHING = ["size", "place", "shard", "slot", "part", "fingerprint", "component", "hits", "n", "window", "ids", "frame", "path", "node", "line", "pos", "score", "low", "high", "number"]


def documents(spark, texts, clashing=False):
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, T._parse_datatype_string(SCHEMA)).repartition(3)
    return df.withColumns({c: F.lit("x") for c in CLASHING}) if clashing else df


def prose(seed, words, vocabulary=400):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) + r.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


AWKWARD = [
    None, None, "", " ", "\n\n", "a", "A", "a b", "A  b", "É é ÀB Σίσυφος ΟΔΟΣ İstanbul", "x\x1cy z\x85w v u", "<|endoftext|> in <|startoftext|>text <|odd|>", "éclair 漢字 👩‍👩‍👧 ９９ ½", "it's we'll I'M don't 's", "tab\tand\r\nreturn  two  spaces ", " lead", "1234567890 !!!??? $$", "word " * 300, "z" * 3000, prose(1, 60), prose(1, 60), prose(1, 60) + " tail", prose(2, 5000),
]
