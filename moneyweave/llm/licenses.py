"""Finding licences named in documents, with DataFrame functions only.

Every licence has signature rules: regular expressions for its full name, its tag in a
source header, a grant that names it and the address of its text; many also for the
characteristic sentences of their text or standard notice. Line breaks, runs of spaces
and comment marks count as one space. A document is searched only for rules whose
keyword it contains. Where findings overlap, the rules'
order decides: a finding inside one of a rule of higher priority (or inside a
longer one of the same priority) is dropped.

Beside the rules, three fixed phrases are looked up word by word in every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import ascii_lower, text_hash

# The phrases searched in every document and the label each stands for.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Label, keyword of the full name, full name, tag and address of each licence. All are matched in lower case.
LICENSES = [
    ("mit", "mit licen", r"\bmit license\b|\bmit licence\b", r"mit", r"opensource\.org/licenses?/mit"),
    ("apache-2", "apache", r"\bapache (?:software )?licen[sc]e,? ?(?:version |v)?2(?:\.0)?\b", r"apache-2\.0", r"apache\.org/licenses/license-2\.0"),
    ("apache-1.1", "apache", r"\bapache (?:software )?licen[sc]e,? ?(?:version |v)?1\.1\b", r"apache-1\.1", r"apache\.org/licenses/license-1\.1"),
    ("bsd-2", "bsd", r"\b(?:simplified bsd|bsd 2.clause|freebsd) licen[sc]e\b", r"bsd-2-clause", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3", "bsd", r"\b(?:new bsd|modified bsd|bsd 3.clause) licen[sc]e\b", r"bsd-3-clause", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4", "bsd", r"\b(?:original bsd|bsd 4.clause) licen[sc]e\b", r"bsd-4-clause", r"spdx\.org/licenses/bsd-4-clause"),
    ("0bsd", "bsd", r"\b(?:zero.clause bsd|bsd zero clause)\b", r"0bsd", r"opensource\.org/licenses?/0bsd"),
    ("gpl-2", "general public", r"\bgnu general public licen[sc]e,? (?:version |v)?2\b", r"gpl-2\.0(?:-only|-or-later)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3", "general public", r"\bgnu general public licen[sc]e,? (?:version |v)?3\b", r"gpl-3\.0(?:-only|-or-later)?", r"gnu\.org/licenses/gpl-3\.0"),
    ("lgpl-2.1", "general public", r"\bgnu lesser general public licen[sc]e,? (?:version |v)?2\.1\b", r"lgpl-2\.1(?:-only|-or-later)?", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3", "general public", r"\bgnu lesser general public licen[sc]e,? (?:version |v)?3\b", r"lgpl-3\.0(?:-only|-or-later)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("agpl-3", "affero", r"\bgnu affero general public licen[sc]e\b", r"agpl-3\.0(?:-only|-or-later)?", r"gnu\.org/licenses/agpl-3\.0"),
    ("gfdl", "documentation", r"\bgnu free documentation licen[sc]e\b", r"gfdl-1\.[123](?:-only|-or-later)?", r"gnu\.org/licenses/fdl"),
    ("mpl-2", "mozilla", r"\bmozilla public licen[sc]e,? (?:version |v)?2\b", r"mpl-2\.0", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("mpl-1.1", "mozilla", r"\bmozilla public licen[sc]e,? (?:version |v)?1\.1\b", r"mpl-1\.1", r"mozilla\.org/(?:en-us/)?mpl/1\.1"),
    ("epl-1", "eclipse", r"\beclipse public licen[sc]e,? ?(?:-? ?v(?:ersion )?)? ?1\b", r"epl-1\.0", r"eclipse\.org/legal/epl-v10"),
    ("epl-2", "eclipse", r"\beclipse public licen[sc]e,? ?(?:-? ?v(?:ersion )?)? ?2\b", r"epl-2\.0", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("cddl-1", "distribution", r"\bcommon development and distribution licen[sc]e\b", r"cddl-1\.[01]", r"opensource\.org/licenses?/cddl"),
    ("cpl-1", "common public", r"\bcommon public licen[sc]e\b", r"cpl-1\.0", r"opensource\.org/licenses?/cpl"),
    ("artistic-2", "artistic", r"\bartistic licen[sc]e,? (?:version |v)?2\b", r"artistic-2\.0", r"opensource\.org/licenses?/artistic-2\.0"),
    ("isc", "isc licen", r"\bisc licen[sc]e\b", r"isc", r"opensource\.org/licenses?/isc"),
    ("zlib", "zlib", r"\bzlib(?:/libpng)? licen[sc]e\b", r"zlib", r"opensource\.org/licenses?/zlib"),
    ("boost", "boost", r"\bboost software licen[sc]e\b", r"bsl-1\.0", r"boost\.org/license_1_0"),
    ("unlicense", "unlicense", r"\bthe unlicense\b", r"unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", r"\bwtfpl\b", r"wtfpl", r"wtfpl\.net"),
    ("python", "python", r"\bpython software foundation licen[sc]e\b", r"(?:psf|python)-2\.0", r"docs\.python\.org/[^ ]{0,20}license"),
    ("php", "php", r"\bphp licen[sc]e,? (?:version |v)?3\b", r"php-3\.0[01]?", r"php\.net/license"),
    ("postgresql", "postgresql", r"\bpostgresql licen[sc]e\b", r"postgresql", r"opensource\.org/licenses?/postgresql"),
    ("ofl", "open font", r"\b(?:sil )?open font licen[sc]e\b", r"ofl-1\.[01]", r"scripts\.sil\.org/ofl"),
    ("eupl", "european", r"\beuropean union public licen[sc]e\b", r"eupl-1\.[012]", r"joinup\.ec\.europa\.eu/[^ ]{0,40}eupl"),
    ("upl", "universal", r"\buniversal permissive licen[sc]e\b", r"upl-1\.0", r"oss\.oracle\.com/licenses/upl"),
    ("ms-pl", "microsoft", r"\bmicrosoft public licen[sc]e\b", r"ms-pl", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft", r"\bmicrosoft reciprocal licen[sc]e\b", r"ms-rl", r"opensource\.org/licenses?/ms-rl"),
    ("odbl", "database", r"\bopen database licen[sc]e\b", r"odbl-1\.0", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "data commons", r"\bopen data commons attribution licen[sc]e\b", r"odc-by-1\.0", r"opendatacommons\.org/licenses/by"),
    ("pddl", "public domain", r"\bpublic domain dedication and licen[sc]e\b", r"pddl-1\.0", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", "cc0", r"\bcc0(?: 1\.0)?\b", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", "attribution", r"\bcreative commons attribution(?: [1-4]\.0| international| licen[sc]e)", r"cc-by-[1-4]\.[05]", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", "sharealike", r"\battribution.sharealike\b", r"cc-by-sa(?:-[1-4]\.[05])?", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by-nd", "noderiv", r"\battribution.noderiv(?:atives|s)\b", r"cc-by-nd(?:-[1-4]\.[05])?", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-nc", "noncommercial", r"\battribution.noncommercial\b", r"cc[- ]by[- ]nc(?:-[1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", "noncommercial", r"\battribution.noncommercial.sharealike\b", r"cc[- ]by[- ]nc[- ]sa(?:-[1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc-nd", "noncommercial", r"\battribution.noncommercial.noderiv(?:atives|s)\b", r"cc[- ]by[- ]nc[- ]nd(?:-[1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-nd"),
    ("public-domain", "public domain", r"\b(?:released|placed|dedicated) (?:in)?to the public domain\b", r"public-domain", r"creativecommons\.org/publicdomain/mark"),
    ("proprietary", "all rights", r"\ball rights reserved\b", r"proprietary", r"example\.invalid/all-rights-reserved"),
]

# Forms of a rule in order of priority: keyword, pattern around the licence's own part, confidence.
BSD = r"redistribution and use in source and binary forms"
GNU_NOTICE = r"licen[sc]e as published by the free software foundation[,;:]? (?:either )?version "
# Label, keyword and pattern of sentences that stand only in a licence's text or standard notice.
WORDING = [
    ("mit", "permission is hereby granted, free", r"permission is hereby granted, free of charge(?!,? to any person or organi[sz]ation)"),
    ("boost", "permission is hereby granted, free", r"permission is hereby granted, free of charge,? to any person or organi[sz]ation"),
    ("apache-1.1", BSD, rf"{BSD}(?=.{{0,2000}}?end-user documentation included with the redistribution)"),
    ("bsd-4", BSD, rf"{BSD}(?!.{{0,2000}}?end-user documentation included)(?=.{{0,2000}}?all advertising materials mentioning)"),
    ("bsd-3", BSD, rf"{BSD}(?!.{{0,2000}}?(?:end-user documentation included|all advertising materials))(?=.{{0,2000}}?neither the names? of)"),
    ("bsd-2", BSD, rf"{BSD}(?!.{{0,2000}}?(?:end-user documentation included|all advertising materials|neither the names? of))"),
    ("gpl-2", "general public", rf"gnu general public {GNU_NOTICE}2"),
    ("gpl-3", "general public", rf"gnu general public {GNU_NOTICE}3"),
    ("lgpl-2.1", "general public", rf"gnu lesser general public {GNU_NOTICE}2\.1"),
    ("lgpl-3", "general public", rf"gnu lesser general public {GNU_NOTICE}3"),
    ("gpl-2", "general public", r"version 2 of the gnu general public licen[sc]e"),
    ("gpl-3", "general public", r"version 3 of the gnu general public licen[sc]e"),
    ("apache-2", "each contributor hereby grants", r"terms and conditions of this license, each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge"),
    ("mpl-2", "mozilla", r"subject to the terms of the mozilla public licen[sc]e, v\. ?2\.0"),
    ("isc", "with or without fee is hereby granted", r"for any purpose with or without fee is hereby granted, provided that"),
    ("0bsd", "with or without fee is hereby granted", r"for any purpose with or without fee is hereby granted(?!, provided)"),
    ("postgresql", "without a written agreement is hereby", r"without fee, and without a written agreement is hereby granted"),
    ("zlib", "as-is", r"this software is provided \W{1,2}as-is\W{1,2} ?without any express or implied warranty"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want to", r"do what the fuck you want to"),
    ("php", "php", r"version 3\.0[01]? of the php licen[sc]e"),
    ("upl", "associated documentation and/or data", r"to any person obtaining a copy of this software, associated documentation and/or data"),
]
# After line breaks and tabs have become spaces: more spaces and the marks that begin or end comment lines.
GAP = r" [ *#;%>|/!-]+"

GRANTED = ("licensed under ", "released under ", "distributed under ", "available under ", "published under ")
GRANT = rf"\b(?:{'|'.join(GRANTED)})(?:the )?(?:terms of (?:the )?)?"
TAG = r"spdx-license-identifier: ?"


def rules() -> list[tuple[int, str, str, str, float]]:
    """Priority (lower is stronger), label, keyword, pattern and confidence of every rule."""
    found = []
    for label, keyword, name, tag, address in LICENSES:
        found += [
            (0, label, "spdx", rf"{TAG}{tag}(?![\w.-]*\w)", 1.0),
            (1, label, keyword, rf"{GRANT}(?:{name})", 0.95),
            (1, label, literal_start(tag), rf"{GRANT}{tag}(?![\w-])", 0.9),
            (2, label, address.replace("\\", "").split("/")[0], address, 0.9),
            (3, label, keyword, name, 0.8),
        ]
        if tag.startswith("cc"):
            forms = sorted({tag.replace("cc[- ]", "cc-"), tag.replace("cc[- ]", "cc ")})
            found += [(3, label, literal_start(form), rf"\b{form}(?![\w-])", 0.8) for form in forms]
    return found + [(1, label, keyword, pattern, 0.95) for label, keyword, pattern in WORDING]


def literal_start(pattern: str) -> str:
    """The plain text that every match of the pattern starts with."""
    return re.split(r"[(\[?]", pattern.replace("\\", ""))[0]


def signs() -> list[str]:
    """Every match of a rule contains one of these: the words of a grant, or else the rule's keyword."""
    found = {*GRANTED, *(keyword for _, _, keyword, pattern, _ in rules() if not pattern.startswith(GRANT))}
    return sorted(sign for sign in found if not any(other in sign for other in found - {sign}))


def word_list(lowered: Column) -> Column:
    """Runs of digits, letters a to z and characters outside ASCII."""
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Every word position at which the phrase begins."""
    first, *rest = phrase.split()

    def start(word: Column, at: Column) -> Column:
        follows = reduce(Column.__and__, [F.get(words, at + k) == w for k, w in enumerate(rest, 1)])
        return F.when((word == first) & follows, at)

    return F.filter(F.transform(words, start), lambda at: at.isNotNull())


def labelled_starts(words: Column, label: str, phrase: str) -> Column:
    return F.transform(phrase_starts(words, phrase), lambda at: F.struct(F.lit(label).alias("label"), at.alias("start")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, also where it is used for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it. The reach doubles in every pass, so n numbers take about log n passes."""

    def passes(first: Column) -> Column:
        reaches = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(first)))), power_of_two)
        return F.aggregate(reaches, first, wider)

    def wider(sofar: Column, reach: Column) -> Column:
        return F.transform(sofar, lambda x, i: F.when(i >= reach, combine(x, F.get(sofar, i - reach))).otherwise(x))

    return once(numbers, passes)


def power_of_two(k: Column) -> Column:
    return F.pow(F.lit(2), k).cast("int")


def count_below(ascending: Column, limit: Column) -> Column:
    """How many of the ascending numbers are below the limit, by halving steps."""
    steps = F.transform(F.sequence(F.length(F.bin(F.size(ascending))), F.lit(0), F.lit(-1)), power_of_two)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(F.coalesce(F.get(ascending, n + step - 1) < limit, F.lit(False)), n + step).otherwise(n),
    )


def findings(lowered: Column) -> Column:
    """All matches of the rules whose keyword the text contains: ``start``, ``end``, ``priority``, ``label``, ``confidence``.

    Places are those in the text as folded by ``folded``.
    """
    table = F.array(
        *[
            F.struct(*[F.lit(v).alias(n) for n, v in zip(("priority", "label", "keyword", "pattern", "confidence"), rule)])
            for rule in rules()
        ]
    )

    def matches(rule: Column) -> Column:
        hits = F.regexp_extract_all(lowered, rule["pattern"], F.lit(0))
        gaps = F.transform(F.split(lowered, rule["pattern"], -1), F.length)

        def placed(cut: Column) -> Column:
            def place(start: Column, i: Column) -> Column:
                return F.struct(
                    start.alias("start"),
                    (start + F.get(cut["sizes"], i)).alias("end"),
                    rule["priority"].alias("priority"),
                    rule["label"].alias("label"),
                    rule["confidence"].alias("confidence"),
                )

            steps = F.transform(cut["sizes"], lambda _, i: F.get(cut["gaps"], i) + F.coalesce(F.get(cut["sizes"], i - 1), F.lit(0)))
            return F.transform(running(steps, add), place)

        return once(F.struct(gaps.alias("gaps"), F.transform(hits, F.length).alias("sizes")), placed)

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(lowered, r["keyword"])), matches))


def spaced(lowered: Column) -> Column:
    """Each line break or tab as a space; every character keeps its place."""
    return F.translate(lowered, "\t\n\r\f\v\u00a0", " " * 6)


def folded(spaced_text: Column) -> Column:
    """Each run of spaces and comment marks as one space."""
    return F.regexp_replace(spaced_text, GAP, " ")


def unfolded(found: Column, spaced_text: Column) -> Column:
    """The findings with their places in the text before it was folded."""
    before = F.transform(F.split(spaced_text, GAP, -1), lambda part, i: F.length(part) + F.when(i > 0, 1).otherwise(0))
    lost = F.transform(F.regexp_extract_all(spaced_text, F.lit(GAP), F.lit(0)), lambda gap: F.length(gap) - 1)

    def moved(gaps: Column) -> Column:
        def original(place: Column) -> Column:
            """The place of a character, moved by what the gaps before it lost."""
            return place + F.coalesce(F.get(gaps["lost"], count_below(gaps["at"], place) - 1), F.lit(0))

        return F.transform(
            found, lambda x: x.withField("start", original(x["start"])).withField("end", original(x["end"] - 1) + 1)
        )

    at = running(before, add)  # the last one is the end of the text, which no place lies behind
    return once(F.struct(at.alias("at"), running(lost, add).alias("lost")), moved)


def not_contained(found: Column) -> Column:
    """The findings that lie in no finding of higher priority, nor in a longer one of the same; sorted by place.

    Sorted by start, the longest first, a finding comes after all that it may lie in. So it is
    enough to know how far those before it reach, for each priority.
    """
    levels = range(4)

    def reach(x: Column) -> Column:
        """Greater for a later end, and for an earlier start among equal ends."""
        return x["end"].cast("long") * (1 << 31) - x["start"]

    def reach_of(ordered: Column, priority: int) -> Column:
        return F.transform(ordered, lambda x: F.when(x["priority"] == priority, reach(x)).otherwise(-1))

    def outermost(ordered: Column) -> Column:
        reaches = F.struct(*[running(reach_of(ordered, p), F.greatest).alias(f"p{p}") for p in levels])

        def kept(known: Column) -> Column:
            def free(x: Column, i: Column) -> Column:
                beaten = [
                    (x["priority"] > p) & (F.get(known[f"p{p}"], i) >= reach(x))
                    | (x["priority"] == p) & (F.get(known[f"p{p}"], i) > reach(x))
                    for p in levels
                ]
                return ~reduce(Column.__or__, beaten)

            return F.filter(ordered, free)

        return once(reaches, kept)

    keyed = F.transform(found, lambda x: F.struct(x["start"].alias("at"), (-x["end"]).alias("back"), x["priority"].alias("level"), x.alias("finding")))
    return once(F.transform(F.array_sort(keyed), lambda x: x["finding"]), outermost)


def license_scan(docs: DataFrame) -> DataFrame:
    """The licences each document names.

    One row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``places`` (phrase
    matches by word position, as ``label`` and ``start``), ``found`` (what the rules
    found and kept, with character positions), ``labels`` (of both, sorted) and ``score``
    (of the surest finding, 0 without any). Null and empty texts have no words and no
    labels. An empty table gives an empty result; other columns are not read.
    """
    lowered = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_hash(docs["text"]).alias("text_hash"),
        ascii_lower(F.coalesce(docs["text"], F.lit(""))).alias("lowered"),
    )
    rows = lowered.select("*", word_list(F.col("lowered")).alias("words"), spaced(F.col("lowered")).alias("spaced"))
    rows = rows.select("*", folded(F.col("spaced")).alias("folded"))
    nothing = F.array().cast("array<struct<label:string,start:int>>")
    places = [
        F.when(
            F.array_contains("words", phrase.split()[0]) & F.array_contains("words", phrase.split()[-1]),
            labelled_starts(F.col("words"), label, phrase),
        ).otherwise(nothing)
        for label, phrase in PHRASES.items()
    ]
    signed = reduce(Column.__or__, [F.contains("folded", F.lit(sign)) for sign in signs()])
    none_found = F.array().cast("array<struct<start:int,end:int,priority:int,label:string,confidence:double>>")
    searched = rows.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*places).alias("places"),
        F.when(signed, findings(F.col("folded"))).otherwise(none_found).alias("all_found"),
        "spaced",
    )
    kept = searched.select("doc_id", "text_hash", "n_words", "places", not_contained(F.col("all_found")).alias("found"), "spaced")
    placed = F.when(F.size("found") > 0, unfolded(F.col("found"), F.col("spaced"))).otherwise(F.col("found"))
    kept = kept.select("doc_id", "text_hash", "n_words", "places", placed.alias("found"))
    sure = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("found.confidence"), F.lit(0.0)))
    return kept.select(
        "*", F.array_sort(F.array_union("places.label", "found.label")).alias("labels"), sure.alias("score")
    )
