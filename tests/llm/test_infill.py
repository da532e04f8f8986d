"""Fill-in-the-middle texts against a plain version that works on one text at a time."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripwire.llm import infill

# Made-up texts: nothing at all, marks of the output format, text that looks like half a mark, other scripts.
ODD = [None, "", "a", "<P>x", "S><P", "<", "<S", ">", "日本語 текст é", "x" * 3000, " \n\t", "no <M> way", "P><<S"]


def plain_version(doc_id, text, epoch=1):
    digest = hashlib.sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[n : n + 8], 16) for n in range(0, 32, 8)]
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("epoch", [1, 2])
def test_outputs_match_the_plain_version_and_restore(spark, epoch):
    random.seed(4)
    parts = ["ab", "Z", " ", "<", "S>", "é", "\n", "1", "語", ">"]
    texts = [*ODD, *["".join(random.choices(parts, k=random.randrange(30))) for _ in range(800)]]
    rows = [(None if n % 50 == 7 else n // 2, text, "x", "x", n) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, output string, row int")
    found = infill.restore(infill.fill_in_middle(documents, epoch)).collect()
    assert len(found) == len(rows) and {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        doc_id, text, *_ = rows[row.row]
        assert (row.units, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_version(doc_id, text, epoch)
        assert row.text == (text or "")


def test_no_documents_and_damaged_outputs(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infill.restore(infill.fill_in_middle(empty)).count() == 0
    damaged = spark.createDataFrame([("<P>a<S>b", "psm")], "output string, form string")
    with pytest.raises(Exception, match="three marks"):
        infill.restore(damaged).select(F.col("text")).collect()
