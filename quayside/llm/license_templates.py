"""License text and notice templates used for license detection."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    category: str
    text: str


# Prefixes for one-sentence license notices.
_NOTICE_PREFIXES = [
    "{} under",
    "this work is {} under",
    "this project is {} under",
    "this software is {} under",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]

# SPDX identifier -> (category, names used in notices).
_LICENSE_NAMES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "All-Rights-Reserved": ("restricted", []),
}

# Creative Commons license code -> (category, conditions).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# The published texts of the short licenses, and the standard headers of the long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_LICENSE_TEXTS = {
    "MIT": [_MIT_GRANT, f"{_MIT_GRANT} {_MIT_TERMS}"],
    "ISC": [_ISC_GRANT, f"{_ISC_GRANT} {_ISC_TERMS}"],
    "BSD-2-Clause": [_BSD_GRANT, f"{_BSD_GRANT} {_BSD_TERMS}"],
    "BSD-3-Clause": [
        _BSD_THIRD_CLAUSE,
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_TERMS}",
    ],
    "Apache-2.0": [_APACHE_HEADER],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "GPL-2.0": [_GNU_HEADER.format("General", 2)],
    "GPL-3.0": [_GNU_HEADER.format("General", 3)],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General", 2.1)],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", 3)],
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", 3)],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "All-Rights-Reserved": ["All rights reserved."],
}


def standard_templates() -> list[Template]:
    """Return the notices, SPDX tags, headers and short texts of common software and content licenses."""
    license_names = dict(_LICENSE_NAMES)
    for code, (category, conditions) in _CREATIVE_COMMONS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            aliases = [
                f"CC {code} {version}",
                f"a Creative Commons {conditions} {version} {jurisdiction} License",
            ]
            license_names[f"CC-{code}-{version}"] = (category, aliases)
    prefixes = [
        prefix.format(verb) for prefix in _NOTICE_PREFIXES for verb in _NOTICE_VERBS
    ]
    templates = []
    for license_id, (category, aliases) in license_names.items():
        notices = [f"{prefix} {alias}" for prefix in prefixes for alias in aliases]
        texts = [
            *notices,
            f"SPDX-License-Identifier: {license_id}",
            *_LICENSE_TEXTS.get(license_id, []),
        ]
        templates += [Template(license_id, category, text) for text in texts]
    return templates


def templates_from_folder(
    folder: str, category: str = "unclassified"
) -> list[Template]:
    """Load one template per ``<license>.txt`` file, the layout the SPDX License List uses for full texts."""
    return [
        Template(path.stem, category, path.read_text("utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]
