"""Default license text and notice templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. A match must include the `key` phrase, which rules out similar licenses."""

    license: str
    category: str
    text: str
    key: str = ""


# Maps each SPDX identifier to its category, followed by the names used for it in license notices.
LICENSE_NAMES = {
    "MIT": ("permissive", "MIT License"),
    "MIT-0": ("permissive", "MIT No Attribution License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ),
    "BSL-1.0": ("permissive", "Boost Software License"),
    "Zlib": ("permissive", "zlib License"),
    "CC0-1.0": ("public-domain", "CC0"),
    "Unlicense": ("public-domain", "Unlicense"),
    "MPL-2.0": (
        "weak-copyleft",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "EPL-2.0": (
        "weak-copyleft",
        "Eclipse Public License, Version 2.0",
        "Eclipse Public License 2.0",
    ),
    "LGPL-2.1": (
        "weak-copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": (
        "weak-copyleft",
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
    ),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
}
# Maps each Creative Commons license code to its category and title. Each exists in every version in CC_VERSIONS.
CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

# Published text of the short licenses, and the standard headers of the long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT_0 = re.sub(r", subject to the following conditions:[^.]*", "", MIT)

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote
the original software."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to
whom the Software is furnished to do so, all subject to the following:"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3 = f"""{BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} of the
License, or (at your option) any later version."""
GNU_GRANT = "{} as published by the Free Software Foundation, either {}"

# The section that distinguishes the AGPL terms from the GPL terms.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. """


def _load_long_license_texts() -> dict[str, str]:
    """Load the published terms of the long licenses, which exclude the "how to apply" appendices."""
    license_files = resources.files("wardlight.llm").joinpath("license_texts").iterdir()
    texts = dict(
        sorted(
            (path.name.removesuffix(".txt"), path.read_text("utf-8"))
            for path in license_files
        )
    )
    gpl_terms = texts["GPL-3.0"].partition("TERMS AND CONDITIONS")[2]
    return texts | {
        "AGPL-3.0": re.sub(
            r"(?s)13\. Use with.*?(?=14\. Revised)", AFFERO_SECTION, gpl_terms
        )
    }


LONG_LICENSE_TEXTS = _load_long_license_texts()
_LONG_LICENSE_KEY_PHRASES = {
    "GPL-3.0": "Use with the GNU Affero",
    "AGPL-3.0": "Remote Network Interaction",
}


def _build_cc_names() -> dict[str, tuple[str, ...]]:
    return {
        f"CC-{code}-{version}": (
            category,
            f"CC {code} {version}",
            f"Creative Commons {title} {version}",
            f"Creative Commons {title} License {version}",
        )
        for code, (category, title) in CC_LICENSES.items()
        for version in CC_VERSIONS
    }


def _build_default_templates() -> tuple[LicenseTemplate, ...]:
    variants = [
        ("MIT", MIT, ""),
        ("MIT-0", MIT_0, "furnished to do so. THE SOFTWARE"),
        ("Zlib", ZLIB, ""),
        ("BSL-1.0", BOOST, "or organization"),
        ("ISC", ISC, ""),
        ("BSD-2-Clause", BSD_2, ""),
        ("BSD-3-Clause", BSD_3, "endorse or promote"),
        ("Unlicense", UNLICENSE, "public domain"),
        ("Apache-2.0", APACHE_HEADER, "Apache License, Version 2.0"),
        ("MPL-2.0", MPL_HEADER, "Mozilla Public License, v. 2.0"),
        *(
            (identifier, terms, _LONG_LICENSE_KEY_PHRASES.get(identifier, ""))
            for identifier, terms in LONG_LICENSE_TEXTS.items()
        ),
    ]
    licenses = LICENSE_NAMES | _build_cc_names()
    for identifier, (_, *names) in licenses.items():
        names += [re.sub(", [Vv]ersion ", " v", name) for name in names if ", " in name]
        if identifier.isalpha():
            # An alphabetic identifier could be an ordinary word, so only match it directly after a notice prefix.
            variants += [
                (identifier, f"{prefix} {identifier}", f"{prefix} {identifier}")
                for prefix in NOTICE_PREFIXES
            ]
        elif identifier in LICENSE_NAMES:
            names.append(identifier)
        variants += [
            (identifier, f"{prefix} {name}", name)
            for prefix in NOTICE_PREFIXES
            for name in names
        ]
        if names[0].startswith("GNU"):
            grant = GNU_GRANT.format(*names[0].split(", "))
            variants.append((identifier, GNU_HEADER.format(grant), grant))
    all_rights_reserved = LicenseTemplate(
        "All-Rights-Reserved",
        "proprietary",
        "All rights reserved",
        "All rights reserved",
    )
    return (
        *(
            LicenseTemplate(identifier, licenses[identifier][0], text, key)
            for identifier, text, key in variants
        ),
        all_rights_reserved,
    )


TEMPLATES = _build_default_templates()
