import textwrap
from dataclasses import replace

from strewnfield.llm.license_scan import find_licenses, train_licenses


def test_families_and_unknown_paragraphs(spark, odd_documents, no_documents):
    texts = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose, without any notice."),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "He lost his driving licence on the way\nlicensed under a Creative Commons Attribution 4.0 International License"),
        (None, "All permissions of the museum apply"),
    ]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    model = train_licenses(documents)
    found = {(row.doc_id, row.paragraph, row.family) for row in find_licenses(documents, model).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "GPL-3.0"), (3, 0, "unknown"), (3, 1, "CC-BY-4.0"), (None, 0, "unknown")}
    assert find_licenses(no_documents, model).count() == 0


#: Public notices as they stand in source files and licence files.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
}


def test_wrapped_notices_are_one_paragraph(spark):
    texts = []
    for width in (50, 72, 79):
        for sign in ("", "# ", " * "):
            for family, notice in NOTICES.items():
                lines = ["Copyright 2020 A. Person", "", *textwrap.wrap(notice, width), "", "Some prose."]
                texts.append((f"{family} {width} {sign}", "\n".join(sign + line for line in lines)))
    documents = spark.createDataFrame(texts, "doc_id string, text string")
    found = find_licenses(documents, train_licenses(documents)).where("paragraph > 0 AND text NOT LIKE '%Copyright 2020%'").collect()
    wrong = [(row.doc_id, row.family, row.chance, row.template_share, row.text) for row in found if row.family != row.doc_id.split()[0]]
    assert not wrong and len({row.doc_id for row in found}) == len(texts)


def test_licences_are_known_by_name(spark):
    texts = {
        "Distributed under GPLv3.": {"GPL-3.0"},
        "Released under Apache 2.0.": {"Apache-2.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": {"MIT", "Apache-2.0"},
        "SPDX-License-Identifier: BSD-3-Clause": {"BSD"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "Use it under the\nGNU GPL, version 2, as you like": {"GPL-2.0"},
        "available under MIT": {"MIT"},
        "This is GPL software": {"unknown"},
        "She studied at MIT and flew an Apache": set(),
    }
    documents = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = find_licenses(documents, train_licenses(documents)).collect()
    assert {text: {row.family for row in found if row.doc_id == text} for text in texts} == texts


def test_the_model_decides_about_names_too(spark, odd_documents):
    prose = "The old mill stood by the river and its wheel turned slowly while the children played. " * 4
    texts = [("alone", "Released under the MIT License"), ("within", f"{prose}Released under the MIT License. {prose}"), ("own", "Apache-2.0")]
    documents = spark.createDataFrame(texts, "doc_id string, text string")
    model = train_licenses(odd_documents.select("text").union(spark.createDataFrame([(prose,)], "text string")))
    assert {(row.doc_id, row.family) for row in find_licenses(documents, model).collect()} == {("alone", "MIT"), ("within", "MIT"), ("own", "Apache-2.0")}
    strict = find_licenses(documents, replace(model, least=1.1)).collect()
    assert {row.family for row in strict} == {"unknown"}
