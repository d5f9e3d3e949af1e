"""Texts of common licences and the short notices that refer to them.

Sources: the licences as published by their authors.  Copyright lines, punctuation and
letter case do not matter here, because texts are compared in canonical form.

Long licences are files in `license_files`, named by licence id; what follows an underscore
tells apart the wordings in which a licence was published.
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
""" + _AS_IS),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
""" + _ISC_DISCLAIMER),
    ("0BSD", """BSD Zero Clause License

Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.
""" + _ISC_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_TERMS + "\n" + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_TERMS + """

3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written
permission.
""" + _BSD_DISCLAIMER),
    ("Zlib", """zlib License

This software is provided 'as-is', without any express or implied warranty. In no event will
the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following
restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote
the original software. If you use this software in a product, an acknowledgment in the
product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as
being the original software.

3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""),
]

# Identifier and full name of licences that one-line notices refer to.
NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Zlib", "zlib License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    *((f"CC-{terms}-{version}", f"CC {terms} {version}")
      for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
      for version in ("2.0", "3.0", "4.0")),
]

# One-line notices; {name} and {id} are those of NAMES.
NOTICES = [
    "Licensed under {name}", "Licensed under the {name}",
    "Released under {name}", "Released under the {name}",
    "Distributed under {name}", "Distributed under the {name}",
    "This work is licensed under {name}", "This work is licensed under the {name}",
    "This project is licensed under {name}", "This project is licensed under the {name}",
    "License: {name}", "License: {id}", "SPDX-License-Identifier: {id}",
]

# Addresses of the Free Software Foundation over time, which its licences and headers contain.
FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307", "675 Mass Ave, Cambridge, MA 02139",
]
FSF_ADDRESS = re.compile(r"51\s+Franklin\s+Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301")

# The header that the GNU licences ask for in each source file.
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation; either version {version} of the License,
or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this {work}; if not, {where}."""
GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# Licences without a file that share most paragraphs with one that has a file: (licence, that
# file's licence, name in the file, own name).  With the names exchanged, shared paragraphs
# count for neither licence, and those with the name for the right one.
RELATIVES = [
    ("AGPL-3.0", "GPL-3.0", r"GNU\s+General\s+Public\s+License", "GNU Affero General Public License"),
    *((f"CC-{terms}-4.0", "CC-BY-SA-4.0", r"Attribution-ShareAlike", name) for terms, name in (
        ("BY", "Attribution"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
]

# Spellings that count as equal, each with the one it is turned into.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"),
    ("acknowledgement", "acknowledgment"), ("authoris", "authoriz"), ("organis", "organiz"),
    ("recognis", "recogniz"), ("utilis", "utiliz"), ("initialis", "initializ"),
    ("artefact", "artifact"), ("catalogue", "catalog"), ("favour", "favor"), ("honour", "honor"),
    ("programme", "program"), ("per cent", "percent"), ("wilful", "willful"), ("whilst", "while"),
    ("https", "http"),
]


def license_files() -> list[tuple[str, str]]:
    """(licence id, text) of every file, with and without the appendix on how to apply it."""
    folder = files("caremetrics.llm") / "license_files"
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text(encoding="utf-8")) for f in folder.iterdir()]
    end = "END OF TERMS AND CONDITIONS"
    return sorted(texts + [(i, t.partition(end)[0] + end) for i, t in texts if end in t])


def gnu_headers() -> list[tuple[str, str]]:
    """(licence id, text) of the file headers, which name an address or a web page."""
    places = ["see <https://www.gnu.org/licenses/>",
              f"write to the Free Software Foundation, Inc., {FSF_ADDRESSES[0]} USA"]
    return [(i, GNU_HEADER.format(work=work, name=name, version=version, where=where))
            for i, name, version in GNU_LICENSES for work in ("program", "library") for where in places]


def known_licenses() -> list[tuple[str, str]]:
    """(licence id, text) of every full text, file header and notice."""
    notices = {(i, n.format(id=i, name=name)) for i, name in NAMES for n in NOTICES}
    long_texts = license_files()
    relatives = [(i, re.sub(old, new, text)) for i, like, old, new in RELATIVES for j, text in long_texts if j == like]
    dated = {(i, FSF_ADDRESS.sub(a, text)) for i, text in long_texts + gnu_headers() for a in FSF_ADDRESSES}
    return FULL_TEXTS + relatives + sorted(dated | notices)
