import pytest
from pyspark.sql import functions as F

from tallyspark.llm.licences import NOTICES, find_licences, train_on

from .rows import documents, odd_rows, prose, with_clashing_columns


@pytest.fixture(scope="module")
def classifier(spark):
    return train_on(documents(spark, [(i, prose(i, 200), None, None) for i in range(60)]))


def test_notices_are_found_where_they_stand_and_prose_is_left_alone(spark, classifier):
    notices = [(family, notice) for family, all_of in NOTICES.items() for notice in all_of]
    texts = [(i, f"{prose(i + 500, 40)}\n{notice}\n{prose(i + 900, 40)}", None, None) for i, (_, notice) in enumerate(notices)]
    rows = documents(spark, texts).select("doc_id", "text", find_licences(F.col("text"), classifier).alias("found")).collect()
    for row in rows:
        family, notice = notices[row["doc_id"]]
        assert [f["family"] for f in row["found"]] == [family]
        assert row["text"][row["found"][0]["start"]:row["found"][0]["end"]] == notice
    clean = documents(spark, [(i, prose(i + 2000, 300), None, None) for i in range(40)])
    assert clean.where(F.size(find_licences(F.col("text"), classifier)) > 0).count() == 0


def test_a_notice_written_differently_keeps_its_family_or_is_unknown(spark, classifier):
    texts = ["This tool is released under the MIT License, see the file.", "Licensed under the Frobnicate Licence, version 9.",
             "A driving license is required."]
    found = [r[0] for r in documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).orderBy("doc_id").select(
        find_licences(F.col("text"), classifier)).collect()]
    assert [f["family"] for f in found[0]] == ["MIT"]
    assert all(f["family"] == "unknown" for f in found[1])
    assert found[2] == []


def test_wrapped_notices_are_one_paragraph(spark, classifier):
    wrapped = {
        "MIT": """// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, including without limitation the rights""",
        "BSD": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
        "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""}
    texts = [(i, f"{prose(i, 20)}\n\n{notice}\n\n{prose(i + 50, 20)}", None, None) for i, notice in enumerate(wrapped.values())]
    for row in documents(spark, texts).select("doc_id", "text", find_licences(F.col("text"), classifier).alias("found")).collect():
        family, notice = list(wrapped.items())[row["doc_id"]]
        assert [(f["family"], row["text"][f["start"]:f["end"]]) for f in row["found"]] == [(family, notice)]


def test_odd_rows_and_empty_tables(spark, classifier):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    assert all(r[0] == [] for r in rows.select(find_licences(F.col("text"), classifier)).collect())
    unread = train_on(rows.limit(0))
    assert rows.select(find_licences(F.lit("Released under the MIT License."), unread)).first()[0][0]["family"] == "MIT"
