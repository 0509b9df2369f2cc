"""Licence texts and notices that the licence scan knows.

Public licence texts and the usual one-line notices.  Long texts lie in the folder
``licences``, one file each.  Keys are SPDX identifiers.  Of AGPL-3.0, CC-BY-4.0,
CC-BY-NC-4.0, CC-BY-ND-4.0 and CC-BY-NC-SA-4.0 only notices are known.
"""

from __future__ import annotations

from importlib.resources import files

# Names under which notices cite a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",
                     "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons "
                        "Attribution-NonCommercial-ShareAlike 4.0 International License"),
}

# Sentences in which notices cite it.
NOTICES = (
    "Licensed under {}", "Licensed under the {}", "Released under the {}", "Released under {}",
    "Distributed under the {}", "This work is licensed under {}",
    "This work is licensed under the {}", "This work is licensed under a {}",
    "This project is licensed under the {}", "SPDX-License-Identifier: {}",
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

BSD_CLOSING = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Whole texts by licence; some carry a title line.
FULL_TEXTS = (
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + MIT_GRANT),
    ("ISC", ISC_GRANT),
    ("ISC", "ISC License\n" + ISC_GRANT),
    ("BSD-2-Clause", BSD_OPENING + BSD_CLOSING),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + BSD_OPENING + BSD_CLOSING),
    ("BSD-3-Clause", BSD_OPENING + BSD_THIRD + BSD_CLOSING),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + BSD_OPENING + BSD_THIRD + BSD_CLOSING),
)


# Licences whose text is a file.
FILED = ("Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0",
         "CC-BY-SA-4.0")
# What comes after this line tells how to apply the licence, and is often left out.
TERMS_END = "END OF TERMS AND CONDITIONS"
# Applying it fills in this line, which then counts as a copyright line.
BLANK_HOLDER = "Copyright [yyyy] [name of copyright owner]"
# Copies of the GNU licences give either address of their publisher.
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")


def filed_texts() -> list[tuple[str, str]]:
    """The long licence texts in the forms in which they are usually copied."""
    found = []
    for licence in FILED:
        text = files("clearfee.llm").joinpath("licences", f"{licence}.txt").read_text("utf-8")
        text = "\n".join(" ".join(line.split()) for line in text.split("\n"))
        forms = {text, text.replace(BLANK_HOLDER, "")}
        terms, end, _ = text.partition(TERMS_END)
        if end:
            forms |= {terms, terms + end}
        forms |= {form.replace(*ADDRESSES) for form in forms}
        found += [(licence, form) for form in sorted(forms)]
    return found


GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {1} as published by the Free Software Foundation, either version {2} of the License, or "
    "(at your option) any later version.")
# The headers that the licences themselves ask for in source files.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
     "file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
     "copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((licence, GNU_HEADER.format(kind, name, version)) for licence, name, version in (
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")) for kind in ("program", "library")),
)


def known_texts() -> list[tuple[str, str]]:
    """Every known text with its licence."""
    notices = [(licence, notice.format(name)) for licence, names in NAMES.items()
               for name in names for notice in NOTICES]
    return [*FULL_TEXTS, *filed_texts(), *HEADERS, *notices]
