"""Templates of log lines: the fixed wording of lines that differ only in some words.

Lines are grouped only with lines of as many words and the same first word,
and at least half of the words of a template are fixed.

1. Each line is named by its most common words, half of all, counted at their
   place among the lines that it could be grouped with. Lines of one message
   type have their fixed wording in common, so most of them get the same name
   and are grouped by an ordinary aggregation, however many there are.
2. What is left are a few templates for each type. Those with enough words that
   another one has too are put together one by one, each with the group that it
   has most words in common with. Groups only lose fixed words by growing, so
   two that don't fit when the later one begins never will.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.workspace import cut_lineage

ANY_WORD = "<*>"
KIND = ("words", "first")


def _tokens(texts: DataFrame, key: str, words: str) -> DataFrame:
    """``(key, place, lines)`` for each word that isn't null: how many lines of its kind have it at its place.

    A kind is a number of words and a first word. Words travel as hashes; two
    that clash would only count as more common.
    """
    hashes = F.transform(words, lambda word, i: F.when(word.isNotNull(), F.xxhash64(F.size(words), F.get(words, F.lit(0)), i, word)))
    tokens = texts.select(key, F.posexplode(hashes).alias("place", "same")).where("same is not null")
    lines = tokens.groupBy("same").agg(F.count("*").alias("lines"))
    # Spark takes the words of a text for a single row and would broadcast them all.
    return tokens.join(lines.hint("merge"), "same").select(key, "place", "lines")


def _needed(words: str) -> Column:
    return F.ceil(F.size(words) / 2).cast("int")


def _fit_together(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the templates of one kind until no two fit together."""
    rows = rows.sort_values("name", ignore_index=True)
    width = len(rows["template"][0])
    codes, spelled = pd.factorize(np.concatenate(rows["template"].to_numpy()))
    codes = codes.reshape(-1, width)  # missing words are -1
    groups, group_of = np.empty_like(codes), np.empty(len(rows), int)
    count = 0
    for row, template in enumerate(codes):
        shared = ((groups[:count] == template) & (template >= 0)).sum(axis=1)
        best = int(shared.argmax()) if count else 0
        if count and 2 * shared[best] >= width:
            groups[best][groups[best] != template] = -1
        else:
            best, count = count, count + 1
            groups[best] = template
        group_of[row] = best
    words = np.append(np.asarray(spelled, object), None)  # -1 is the last one
    return pd.DataFrame({"name": rows["name"], "template": [words[groups[g]] for g in group_of]})


def line_templates(df: DataFrame, line_id: str, col: str) -> DataFrame:
    """``(line_id, template)`` for every line with a word.

    Words lie between runs of spaces and tabs. A template has the words that all
    its lines share and ``<*>`` elsewhere; no two templates could be joined with
    half of their words still shared.
    """
    words = F.filter(F.split(col, "[ \t]+", -1), lambda word: word != "")
    lines = df.select(line_id, F.array_join(words, " ").alias("text")).where("text <> ''")
    # Long texts have many words, which carry a number instead of the text.
    texts = cut_lineage(lines.select("text").distinct().withColumn("number", F.monotonically_increasing_id()))
    split = texts.withColumn("split", F.split("text", " ", -1))

    # All lines of a kind have the first word, so it always comes first.
    rank = F.struct((F.col("place") > 0).alias("later"), (-F.col("lines")).alias("rank"), "place")
    common = _tokens(split, "number", "split").groupBy("number").agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
    places = common.select("number", F.slice("ranked.place", F.lit(1), _needed("ranked")).alias("places"))
    fixed = F.transform(F.sort_array("places"), lambda place: F.struct(place.alias("place"), F.get("split", place).alias("word")))
    name = F.sha2(F.to_json(F.struct(F.size("split").alias("words"), fixed.alias("fixed"))), 256)
    named = cut_lineage(split.join(places.hint("merge"), "number").select("text", name.alias("name")))

    # Most names have one text, whose words are the template; the others are compared word by word.
    one = named.groupBy("name").agg(F.count("*").alias("texts"), F.min("text").alias("text"))
    several = named.join(one.where("texts > 1").select("name"), "name").select("name", F.posexplode(F.split("text", " ", -1)).alias("place", "word"))
    agreed = F.when(F.min("word") == F.max("word"), F.min("word")).alias("word")
    in_order = F.sort_array(F.collect_list(F.struct("place", "word")))
    merged = several.groupBy("name", "place").agg(agreed).groupBy("name").agg(in_order.alias("placed")).select("name", F.col("placed.word").alias("template"))
    templates = cut_lineage(one.where("texts = 1").select("name", F.split("text", " ", -1).alias("template")).unionByName(merged))

    # Only templates with enough words that others have too can fit together.
    shared = _tokens(templates, "name", "template").where("lines > 1").groupBy("name").count()
    kind = [F.size("template").alias("words"), F.get("template", F.lit(0)).alias("first")]
    open_ones = shared.join(templates, "name").where(F.col("count") >= _needed("template")).select("name", *kind, "template")
    joined = open_ones.groupBy(*KIND).applyInPandas(_fit_together, "name string, template array<string>")
    final = templates.join(joined.withColumnRenamed("template", "wider").hint("merge"), "name", "left")
    wording = F.array_join(F.coalesce("wider", "template"), " ", ANY_WORD).alias("template")
    return lines.join(named.hint("merge"), "text").join(final.select("name", wording).hint("merge"), "name").select(line_id, "template")
