"""License templates (notices, titles, file headers and full texts) by SPDX ID, and patterns for detecting license terms.

The full texts are stored in ``license_data`` exactly as published by their license stewards.
"""

from importlib import resources

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

# License IDs that can be recognized in a notice.
_SPDX_IDS = """AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 BUSL-1.1 CC0-1.0 EPL-1.0
EPL-2.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0 SSPL-1.0
Unlicense Zlib""".split() + [
    f"CC-BY{commercial_suffix}{derivatives_suffix}-{version}"
    for commercial_suffix in ("", "-NC")
    for derivatives_suffix in ("", "-ND", "-SA")
    for version in ("2.0", "2.5", "3.0", "4.0")
]

# Title lines of the full license texts.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
}

NOTICE_TEMPLATES = (
    *_LICENSE_TITLES.items(),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _SPDX_IDS),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD_TEXT.format("")),
    ("BSD-3-Clause", _BSD_TEXT.format(_BSD_THIRD_CLAUSE)),
    ("GPL-1.0", _GNU_HEADER.format("General Public License", "1")),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("ISC", _ISC_TEXT),
    ("LGPL-2.0", _GNU_HEADER.format("Library General Public License", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    (RIGHTS_RESERVED, "All rights reserved."),
    ("MIT", _MIT_TEXT),
    ("MPL-2.0", _MOZILLA_HEADER),
)

FULL_LICENSE_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in resources.files(__package__).joinpath("license_data").iterdir()
)

LICENSE_TEMPLATES = (*NOTICE_TEMPLATES, *FULL_LICENSE_TEXTS)

# Regex replacements applied in order to lowercased text. The first strips the copyright year and holder.
NORMALIZATION_RULES = {
    r"(?m)(copyright *+(\(c\)|©)|(copyright|\(c\)|©) *+\d{4}).*?"
    r"(?=all rights|licen[cs]ed|released|distributed|\b\w++ licen[cs]e\b|\.\s|$)": " ",
    "licence": "license",
    r"(lesser|library)\W++general\W++public\W++license": "lgpl license",
    r"affero\W++general\W++public\W++license": "agpl license",
    r"general\W++public\W++license": "gpl license",
    r"free\W++documentation\W++license": "gfdl license",
    r"mozilla\W++public\W++license": "mpl license",
    r"eclipse\W++public\W++license": "epl license",
    r"server\W++side\W++public\W++license": "sspl license",
    r"business\W++source\W++license": "busl license",
    r"creative\W++commons": "cc",
    r"\bcc\W++attribution|\battribution(?=-(non|no|share))": "cc by",
    r"\bnon\W*+commercial\b": "nc",
    r"\bno\W*+deriv(s|atives|ative\W++works)\b": "nd",
    r"\bshare\W*+alike\b": "sa",
    r"(?<=pl|\W)v\.? ?(?=\d)": " ",
    r"(?<=\d)\.0\b": "",
}

# Boilerplate words that can appear in any notice and do not help identify its license.
STOP_WORDS = """a an and are available code distributed file found gnu identifier in international is later licensed
of only or program project published released software source spdx terms the this to under universal unported version
work""".split()

# Terms that restrict a license or indicate a different one. A passage containing one only matches templates that do too.
RESTRICTIVE_TERMS = """advertising agpl busl commercial commons confidential endorse epl evil gfdl gpl lgpl mpl nc nd
not prohibited proprietary remotely sa sspl""".split()

# Sentence patterns for, in order: usage restrictions, license statements of any kind, and references to a license file.
RESTRICTION_PATTERN = (
    r"(?i)(?<! and | or )non-?commercial( research)? (use|purpose)|\bnot?\b.{0,40} commercial (use|purpose)"
    r"|commercial use.{0,20}(not|prohibited)|proprietary and confidential|confidential and proprietary|commons clause"
    r"|\b(academic|educational|evaluation|personal|research) (use|purposes) only|unauthori[sz]ed copying"
    r"|\b(may|must|shall) not\b.{0,40}\bredistribute|\bdo not (re)?distribute\W*+(this|without|\d*+$)"
    r"|redistribution.{0,40} is (strictly )?(prohibited|forbidden|not (allowed|permitted))"
)
LICENSE_STATEMENT_PATTERN = (
    rf"{RESTRICTION_PATTERN}|spdx-license-identifier|\blicen[cs]ed\W*+(under|to|for|as|only|$)|\A\W*+licen[cs]e\W?+:"
    r"|\b(under|subject to|governed by)\b.{0,80}\blicen[cs]e|under the terms of|hereby granted|redistribution and use"
    r"|\b(public|source|mit|bsd|apache|commercial|proprietary)\b.{0,12}\blicen[cs]e|\b[al]?gpl(\b|v\d)"
    r"|creative commons|\bcc[ -]?(by|0)\b|attribution-(non|no|share)"
)
LICENSE_REFERENCE_PATTERN = r"\b(LICEN[CS]E|COPYING)\b|(?i:\blicen[cs]e(\.\w+| file))"

# Keyword prefilter. Every license statement contains at least one of these, so text without any is skipped.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)(?=[acghlnprtu])(licen[cs]|rights reserved|hereby granted|redistribut|com(mons|mercial)|proprietary"
    r"|terms of|gpl|attribution-|\bcc[ -]?(by|0)\b|(use|purposes) only|unauthori[sz]ed copying|not distribute)"
)
