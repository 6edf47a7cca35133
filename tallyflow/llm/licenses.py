"""License scan: ordered signature rules over whole texts.

``detect_licenses`` finds license statements.  Each rule is a regular expression over
the lower-cased words of a text, gated by a keyword: a text is only searched for the
rules whose keyword it contains.  Rules come in three priorities (a machine-readable
tag, a grant or clause, a bare name).  A detection that lies inside another one of the
same or a better priority is dropped, so ``gnu general public license version 3`` does
not also report the unversioned license.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import ALPHANUMERIC, count_spaces, read_corpus_table, spaced_words, text_key, whole_text

#: Phrases whose places are counted exactly, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

TAG, CLAUSE, NAME = 1, 2, 3
CONFIDENCE = {TAG: 1.0, CLAUSE: 0.9, NAME: 0.6}

#: Label, keyword and name of each license, as words: punctuation is a space.
LICENSE_NAMES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[cs]e(?: v(?:ersion)? ?2(?: 0)?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e v(?:ersion)? ?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e(?: v(?:ersion)? ?1 [123])?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e v(?:ersion)? ?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?(?: licen[cs]e)?"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("mit", "mit", r"(?:the )?mit licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?|2 clause bsd(?: licen[cs]e)?)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?|3 clause bsd(?: licen[cs]e)?)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?|4 clause bsd(?: licen[cs]e)?)"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e v(?:ersion)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e v(?:ersion)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common public", r"common public licen[cs]e"),
    ("eupl-1.2", "european", r"european union public licen[cs]e"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e v?(?:ersion)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e v?(?:ersion)? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e"),
    ("busl-1.1", "business", r"business source licen[cs]e"),
    ("sspl-1.0", "server side", r"server side public licen[cs]e"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("python-2.0", "python", r"python (?:software foundation )?licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ncsa", "illinois", r"university of illinois ncsa open source licen[cs]e"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e"),
    ("afl-3.0", "academic", r"academic free licen[cs]e"),
    ("osl-3.0", "open software", r"open software licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[cs]e"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[cs]e"),
    ("odbl-1.0", "database", r"open database licen[cs]e"),
    ("odc-by-1.0", "data commons", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "dedication", r"public domain dedication and licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1234] 0)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1234] 0)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1234] 0)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1234] 0)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1234] 0)?"),
    ("cc-by", "cc by", r"cc by(?: [1234] 0)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: licen[cs]e)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: licen[cs]e)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: licen[cs]e)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: licen[cs]e)?"),
    ("cc-by", "commons", r"creative commons attribution(?: licen[cs]e)?"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
]

#: Label, keyword and wording of clauses that identify a license without naming it.
CLAUSES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "distribute this software", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("proprietary", "reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
]


def needed_words(keyword: str, pattern: str) -> str:
    """Words that every match of a rule holds: ``licen`` if the pattern asks for it, else the keyword."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", pattern)) != pattern:
        pattern = shorter
    return "licen" if "licen" in pattern and "|" not in pattern else keyword


#: Words without which no rule applies; they are looked for in the text as it is.
VOCABULARY = sorted({"spdx", *(needed_words(keyword, pattern) for _, keyword, pattern in LICENSE_NAMES + CLAUSES)})

GRANT = (r"(?:licen[cs]ed|released|distributed|published|provided|available|covered) "
         r"(?:under|by) (?:the )?(?:terms of (?:the )?)?")


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules in order: (priority, label, keyword, pattern over spaced words)."""
    rules = [(TAG, label, "spdx", rf"spdx license identifier (?:{label.replace('-', ' ').replace('.', ' ')})")
             for label in dict.fromkeys(label for label, _, _ in LICENSE_NAMES)]
    rules += [(CLAUSE, label, keyword, GRANT + name) for label, keyword, name in LICENSE_NAMES]
    rules += [(CLAUSE, label, keyword, wording) for label, keyword, wording in CLAUSES]
    rules += [(NAME, label, keyword, name) for label, keyword, name in LICENSE_NAMES]
    return [(p, label, keyword, rf"(?<![^ ]){pattern}(?= )") for p, label, keyword, pattern in rules]


def speaks_of_licenses(text: Column) -> Column:
    """Whether a text holds any of the vocabulary, in any case; most texts end here."""
    first = "".join(sorted({stem[0] + stem[0].upper() for stem in VOCABULARY}))
    rest = "|".join(sorted({stem[1:].replace(" ", "[^0-9A-Za-z]+") for stem in VOCABULARY}))
    return text.rlike(f"[{first}](?i:{rest})")


def _rule_array() -> Column:
    return F.array(*[
        F.struct(F.lit(i).alias("rule"), F.lit(p).alias("priority"), F.lit(label).alias("label"),
                 F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
        for i, (p, label, keyword, pattern) in enumerate(signature_rules())])


def detect_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License statements that stand after suppression, one row each.

    Returns the id, ``text_key`` (64-bit key of the text), ``label``, ``priority``,
    ``start_word`` and ``end_word`` (exclusive), counted from 0.  Null and empty texts
    have no detections; repeated rows give the same detections once; an empty table
    gives none.  Other columns of ``docs`` are ignored.
    """
    gated = (docs.where(speaks_of_licenses(F.col(text_column)))
             .select(F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                     spaced_words(whole_text(F.col(text_column))).alias("words")))
    searched = gated.select("doc_id", "text_key", "words", F.explode(F.filter(
        _rule_array(), lambda r: F.contains(F.col("words"), r["keyword"]))).alias("r"))
    between = F.split("words", F.col("r.pattern"), F.lit(-1))
    found = F.regexp_extract_all("words", F.col("r.pattern"), F.lit(0))
    places = (searched.where(F.regexp_like("words", F.col("r.pattern")))
              .select("doc_id", "text_key", "r.rule", "r.priority", "r.label",
                      F.posexplode(F.arrays_zip(between.alias("gap"), found.alias("hit"))).alias("i", "part")))
    before = (Window.partitionBy("doc_id", "text_key", "rule").orderBy("i")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = count_spaces(F.coalesce("part.hit", F.lit("")))
    spans = (places.dropDuplicates(["doc_id", "text_key", "rule", "i"])
             .withColumn("start_word", F.sum(count_spaces(F.col("part.gap")) + inside).over(before) - inside)
             .where("part.hit is not null")
             .withColumn("end_word", F.col("start_word") + inside + 1))
    # Sorted this way, whatever contains a span stands before it.
    earlier = (Window.partitionBy("doc_id", "text_key")
               .orderBy("start_word", F.desc("end_word"), "priority", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.lit(False)
    for priority in (TAG, CLAUSE, NAME):
        reach = F.max(F.when(F.col("priority") <= priority, F.col("end_word"))).over(earlier)
        covered = covered | ((F.col("priority") == priority) & (F.coalesce(reach, F.lit(0)) >= F.col("end_word")))
    return (spans.withColumn("covered", covered).where(~F.col("covered"))
            .select("doc_id", "text_key", "label", "priority", "start_word", "end_word"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses of every row of ``docs``: base phrases counted, all labels, and a score.

    ``n_base`` counts all places of the base phrases, ``first_word`` and ``last_word``
    are the smallest and largest of their starts (null without one).  ``labels`` joins
    the base labels and those of ``detect_licenses``; ``score`` is the confidence of the
    best detection, 0 without any.  Every input row gives one row, repeated rows too;
    a null text counts as empty.
    """
    phrases = "|".join(BASE_PHRASES)
    mark = "\x01"  # cannot occur among words
    text = whole_text(F.col(text_column))
    marked = (docs.select(F.col(id_column).alias("doc_id"), text_key(text).alias("text_key"),
                          F.regexp_count(text, F.lit(ALPHANUMERIC)).cast("long").alias("n_words"),
                          F.when(speaks_of_licenses(text), spaced_words(text)).otherwise(F.lit("")).alias("words"))
              .withColumn("marked", F.regexp_replace("words", rf"(?<![^ ])(?=(?:{phrases}) )", mark)))
    hit = F.contains("marked", F.lit(mark))
    base = marked.select(
        "doc_id", "text_key", "n_words",
        (F.length("marked") - F.length("words")).cast("long").alias("n_base"),
        F.when(hit, count_spaces(F.substring_index("marked", mark, 1))).alias("first_word"),
        F.when(hit, F.col("n_words") - count_spaces(F.substring_index("marked", mark, -1))).alias("last_word"),
        F.array_compact(F.array(*[F.when(F.contains("marked", F.lit(f"{mark}{phrase} ")), F.lit(label))
                                  for phrase, label in BASE_PHRASES.items()])).alias("base"))
    found = (detect_licenses(docs, id_column, text_column).groupBy("doc_id", "text_key")
             .agg(F.collect_set("label").alias("more"), F.min("priority").alias("best"))
             .withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"}))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                       & (F.col("text_key") == F.col("found_key")), "left")
    confidence = F.lit(0.0)
    for priority, value in CONFIDENCE.items():
        confidence = F.when(F.col("best") == priority, F.lit(value)).otherwise(confidence)
    joined_labels = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(joined_labels), ",").alias("labels"),
        confidence.alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, so that a corpus can be filtered by its terms of use."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))
