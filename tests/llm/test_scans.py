import re

from moneyweave.llm.licenses import GAP, GRANT, PHRASES, license_scan, rules, signs
from moneyweave.llm.privacy import emails, luhn, private_spans, protected_spans, sanitized, surroundings
from tests.llm.conftest import prose

# All addresses, numbers and names below are made up for the test.


def test_fixed_patterns_match_plain_regular_expressions():
    text = (
        "a.b@c.de x@y @z.com q@w.e.r_t@u.io +49 (30) 1234-567 and 4111 1111 1111 1111, 4111-1111-1111-1112; "
        "10.0.0.1 1.2.3.4.5 256.1.1.1 0010.2.3.4 é+1 23 4567890.a@@b.c m@n.o@p.q"
    )
    expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        expected += [("ip", *m.span())] if all(int(p) < 256 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        expected += [("card", *m.span())] if 13 <= len(digits) <= 19 and luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        expected += [("phone", *m.span())] if 9 <= len(re.sub(r"\D", "", m[0])) <= 15 else []
    assert protected_spans(text) == expected
    assert {kind for kind, _, _ in expected} == {"email", "ip", "card", "phone"}
    assert protected_spans("1.2.3." + "0" * 5000 + "7 1.2.3." + "9" * 5000) == [("ip", 0, 5007)]
    assert list(emails("x" * 200_000 + " @ " + "y" * 200_000)) == []


def test_only_terms_split_by_the_edge_of_the_context_are_left_out():
    def near(text):
        return surroundings(text, text.index("jane@x.org"), text.index("jane@x.org") + 10)

    assert near("Jane jane@x.org") == near("jane@x.org Jane") == ["jane"]
    assert near("Jane Roe jane@x.org, Rome") == ["jane", "roe", "rome"]
    dots = "." * 113
    assert near(f"split {dots} jane@x.org {dots} split") == ["split", "split"]
    assert near(f"xsplit {dots} jane@x.org {dots} splitx") == []
    assert near(f"ab whole {dots} jane@x.org") == ["whole"]


def test_terms_that_give_an_entity_away_are_marked(documents):
    rows = [(i, f"{prose(i, 30)} write to zanzibar office at kim@example.com about {prose(50 + i, 30)}") for i in range(6)]
    rows += [(10 + i, f"{prose(90 + i, 40)} write to office about {prose(70 + i, 5)}") for i in range(40)]
    rows += [(60, f"{prose(7, 9)} zanzibar {prose(8, 9)}"), (61, None), (62, ""), (None, "lee@example.org")]
    docs = documents(*rows)
    spans = private_spans(docs, threshold=0.9)
    found = {r["doc_id"]: r for r in spans.collect()}
    texts = dict(rows)
    marked = {texts[i][s["start"] : s["end"]] for i, r in found.items() for s in r["terms"]}
    assert marked == {"zanzibar"} and len(found) == len(rows)
    assert len(found[60]["terms"]) == 1 and not found[10]["terms"] and not found[61]["base"]
    assert [s["kind"] for s in found[None]["base"]] == ["email"]
    masked = {r["doc_id"]: r["text"] for r in sanitized(docs, spans).collect()}
    assert "write to [term] office at [email] about" in masked[0]
    assert masked[10] == texts[10] and masked[61] == "" and masked[None] == "[email]"
    assert private_spans(docs.where("false")).count() == 0


def test_terms_beside_a_value_seen_once_or_in_copies_are_marked(documents):
    copied = f"{prose(3, 12)} ask quillfeather at ann@example.com {prose(4, 12)}"
    rows = [(i, f"{prose(200 + i, 20)} {copied} {prose(300 + i, 20)}") for i in range(8)]
    rows += [(10, f"{prose(5, 30)} ask thistlewood at bob@example.com or later {prose(6, 30)}")]
    rows += [(20 + i, f"{prose(400 + i, 20)} ask at noon or later {prose(500 + i, 20)}") for i in range(60)]
    texts = dict(rows)
    found = private_spans(documents(*rows), threshold=0.9).collect()
    marked = {(r["doc_id"], texts[r["doc_id"]][s["start"] : s["end"]]) for r in found for s in r["terms"]}
    assert {(10, "thistlewood"), *((i, "quillfeather") for i in range(8))} <= marked
    assert not {word for _, word in marked} & {"ask", "later"}


def test_licenses(documents):
    rows = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "Used under the MIT license. Again: UNDER THE MIT LICENSE",
        3: "SPDX-License-Identifier: GPL-3.0-or-later",
        4: "Creative Commons Attribution-NonCommercial-ShareAlike, CC BY-NC-SA",
        5: "The committee permits walks in the public domain of letters.",
        6: None,
        7: "",
        8: "été cc-by nc",
    }
    docs = documents(*rows.items(), (2, rows[2]))
    found = {r["doc_id"]: r for r in license_scan(docs).collect()}
    assert {i: r["labels"] for i, r in found.items()} == {
        1: ["apache-2"],
        2: ["mit"],
        3: ["gpl-3"],
        4: ["cc-by-nc", "cc-by-nc-sa"],  # the phrase "cc by nc" stays beside the longer licence
        5: [],
        6: [],
        7: [],
        8: ["cc-by-nc"],
    }
    assert [p["start"] for p in found[2]["places"]] == [1, 6] and found[2]["n_words"] == 10
    assert found[8]["places"][0]["start"] == 1 and found[5]["score"] == 0 and found[6]["n_words"] == 0
    assert all(0 < r["score"] <= 1 for i, r in found.items() if r["labels"])
    for finding in found[1]["found"]:
        assert rows[1].lower()[finding["start"] : finding["end"]].startswith("licensed under the apache")
    assert license_scan(docs.where("false")).count() == 0


def test_rules_are_valid_and_their_keywords_occur_in_matches():
    assert len(rules()) > 200 and len(PHRASES) == 3
    for _, label, keyword, pattern, confidence in rules():
        re.compile(pattern)
        assert keyword == keyword.lower() and 0 < confidence <= 1 and label


def test_no_text_that_a_rule_matches_is_skipped(documents):
    rows = {
        "released under MIT": "mit",
        "Available under Apache-2.0": "apache-2",
        "distributed under the terms of the GPL-3.0-or-later": "gpl-3",
        "published under the PSF-2.0": "python",
        "https://joinup.ec.europa.eu/collection/eupl": "eupl",
        "see oss.oracle.com/licenses/upl": "upl",
        "CC BY-NC-SA": "cc-by-nc-sa",
    }
    found = {r["doc_id"]: r for r in license_scan(documents(*enumerate(rows))).collect()}
    for i, label in enumerate(rows.values()):
        assert label in found[i]["labels"] and found[i]["score"] > 0
    for _, _, keyword, pattern, _ in rules():
        assert pattern.startswith(GRANT) or any(sign in keyword for sign in signs())


def test_licenses_are_known_by_their_own_wording_across_lines_and_comments(documents):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted."
    rows = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "/*\n * Permission is hereby\n * granted, free of charge, to any person or organization": ["boost"],
        bsd: ["bsd-2"],
        f"{bsd}\n * Neither the name of the holder": ["bsd-3"],
        "# the GNU General Public License as published by\n#   the Free Software Foundation, either version 3": ["gpl-3"],
        "é  \n\n  the Apache\n//   License,\tVersion 2.0 or": ["apache-2"],
    }
    found = {r["doc_id"]: r for r in license_scan(documents(*enumerate(rows))).collect()}
    assert [found[i]["labels"] for i in range(len(rows))] == list(rows.values())
    place = found[5]["found"][0]
    assert list(rows)[5][place["start"] : place["end"]] == "Apache\n//   License,\tVersion 2.0"


def test_places_of_many_licenses_in_one_text(documents):
    names = ["the MIT License", "Licensed under the  Apache License,\n#  Version 2.0", "CC BY-NC-SA", "GPL-3.0", "mozilla public\t license 2.0", "x -- y"]
    text = " and\n ".join(names[i * i % 7 % 6] + "!" * (i % 3) for i in range(900))
    # In plain Python: every match in the folded text, less those inside a stronger one, moved back by the gaps before it.
    spaced = re.sub(r"[\t\n]", " ", text.lower())
    origin, end = [], 0
    for gap in re.finditer(GAP, spaced):
        origin += range(end, gap.start() + 1)
        end = gap.end()
    origin += range(end, len(spaced))
    folded = re.sub(GAP, " ", spaced)
    hits = {
        (m.start(), m.end(), priority, label)
        for priority, label, keyword, pattern, _ in rules() if keyword in folded for m in re.finditer(pattern, folded)
    }
    kept = {
        (origin[s], origin[e - 1] + 1, p, label) for s, e, p, label in hits
        if not any(a <= s and b >= e and (q < p or q == p and b - a > e - s) for a, b, q, _ in hits)
    }
    [row] = license_scan(documents((1, text))).collect()
    assert len(kept) > 600 and {(f["start"], f["end"], f["priority"], f["label"]) for f in row["found"]} == kept
