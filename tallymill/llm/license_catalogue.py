"""Default catalogue of licence texts and one-line notices for licence scans, keyed by SPDX ID."""

from collections import Counter
from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A notice combines one of these subjects, one of these verbs and a licence name.
NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("work", "file", "project", "software", "page")),
)
NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")

# Aliases for licences that have no version in their name.
LICENSE_ALIASES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "Zlib": ("zlib",),
}

# Versions and full name of each licence family.
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
LICENSE_FAMILIES = {
    "Apache": (("2.0",), "Apache License"),
    "MPL": (("1.1", "2.0"), "Mozilla Public License"),
    "EPL": (("1.0", "2.0"), "Eclipse Public License"),
    "GPL": (("2.0", "3.0"), "GNU General Public License"),
    "LGPL": (("2.1", "3.0"), "GNU Lesser General Public License"),
    "AGPL": (("3.0",), "GNU Affero General Public License"),
    "GFDL": (("1.2", "1.3"), "GNU Free Documentation License"),
    "CC0": (("1.0",), "Creative Commons Zero"),
    "CC-BY": (CREATIVE_COMMONS_VERSIONS, "Creative Commons Attribution"),
    "CC-BY-SA": (CREATIVE_COMMONS_VERSIONS, "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        CREATIVE_COMMONS_VERSIONS,
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        CREATIVE_COMMONS_VERSIONS,
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-NC-SA": (
        CREATIVE_COMMONS_VERSIONS,
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "CC-BY-NC-ND": (
        CREATIVE_COMMONS_VERSIONS,
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
}

# Published texts of short licences and standard headers of long ones.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEMPLATE = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

BSD_TEMPLATE = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GPL_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

MPL_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC_TEMPLATE.format(condition=ISC_CONDITION),
    "0BSD": ISC_TEMPLATE.format(condition=""),
    "BSD-2-Clause": BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": BSD_TEMPLATE.format(third_clause=BSD_THIRD_CLAUSE),
    "Apache-2.0": APACHE_HEADER,
    "GPL-3.0-or-later": GPL_HEADER,
    "MPL-2.0": MPL_HEADER,
}

# Digests of the full published texts of long licences, from ``licenses.build_digest_lookup``.
# Apache-2.0 also has variants without its appendix and without its end-of-terms line.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    ("GFDL-1.2", "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552"),
    ("GFDL-1.3", "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff"),
    ("GPL-1.0", "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644"),
    ("GPL-2.0", "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68"),
    ("GPL-3.0", "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1"),
    ("LGPL-2.0", "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af"),
    ("LGPL-2.1", "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"),
    ("MPL-2.0", "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363"),
)


def _names() -> dict[str, list[str]]:
    names = {
        license_id: list(aliases) for license_id, aliases in LICENSE_ALIASES.items()
    }
    for family, (versions, full_name) in LICENSE_FAMILIES.items():
        for version in versions:
            version_numbers = sorted({version, version.removesuffix(".0")})
            variants = product(
                (family, full_name), ("", "v", "version "), version_numbers
            )
            names[f"{family}-{version}"] = [
                f"{name} {prefix}{n}" for name, prefix, n in variants
            ]
    return names


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, names in _names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, name in product(NOTICE_SUBJECTS, NOTICE_VERBS, names):
            has_license_word = "License" in name
            for phrase in (
                [f"the {name}"] if has_license_word else [name, f"the {name} license"]
            ):
                yield license_id, f"{subject} {verb} under {phrase}."


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    first_paragraphs = {
        license_id: text.partition("\n\n")[0]
        for license_id, text in LICENSE_TEXTS.items()
    }
    paragraph_counts = Counter(first_paragraphs.values())
    for license_id, text in LICENSE_TEXTS.items():
        titles = ["", "BSD License"] if license_id.startswith("BSD") else [""]
        for name in LICENSE_ALIASES.get(license_id, ()):
            titles += [
                f"{name} License",
                f"The {name} License",
                f"The {name} License ({name})",
            ]
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
        if paragraph_counts[first_paragraphs[license_id]] == 1:
            yield license_id, first_paragraphs[license_id]


def list_license_variants() -> list[tuple[str, str]]:
    """Return a (licence ID, text) pair for each known licence variant.

    Variants include the notices, the full texts with and without a title, and any first paragraph
    that is unique to one licence.
    """
    return [*_iter_notices(), *_iter_full_texts()]
