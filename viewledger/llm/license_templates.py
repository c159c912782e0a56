"""Standard text templates for common licenses and license notices."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """One wording of a license. A match must include all `key_words`, such as name and version.

    If `text` has an `opening` that identifies the license, the opening alone also matches.
    """

    license: str
    category: str
    text: str
    key_words: str = ""
    opening: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_GNU_SHORT = "This work is licensed under the {name}, version {version}."

# Identifier, the words before "General Public License", and version.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU", "2"),
    ("GPL-3.0", "GNU", "3"),
    ("LGPL-2.1", "GNU Lesser", "2.1"),
    ("LGPL-3.0", "GNU Lesser", "3"),
    ("AGPL-3.0", "GNU Affero", "3"),
)

# The Creative Commons 4.0 licenses: abbreviation, name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)


def _make_template_with_disclaimer(
    name: str, opening: str, disclaimer: str, key_words: str = ""
) -> LicenseTemplate:
    return LicenseTemplate(name, PERMISSIVE, opening + disclaimer, key_words, opening)


TEMPLATES = (
    _make_template_with_disclaimer("MIT", _MIT, _MIT_DISCLAIMER),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License.", "MIT"),
    _make_template_with_disclaimer("ISC", _ISC, _ISC_DISCLAIMER),
    _make_template_with_disclaimer("BSD-2-Clause", _BSD, _BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-2-Clause", PERMISSIVE, "Licensed under the BSD 2-Clause License.", "BSD 2"
    ),
    _make_template_with_disclaimer(
        "BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, _BSD_DISCLAIMER, "endorse"
    ),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, "Licensed under the BSD 3-Clause License.", "BSD 3"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE, "unencumbered"),
    LicenseTemplate(
        "CC0-1.0", PERMISSIVE, "This work is marked with CC0 1.0 Universal.", "CC0"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA, "Mozilla"),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
    *(
        LicenseTemplate(
            identifier,
            COPYLEFT,
            text.format(name=f"{prefix} General Public License", version=version),
            f"{prefix} {version}",
        )
        for identifier, prefix, version in _GNU_LICENSES
        for text in (_GNU, _GNU_SHORT)
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", category, text, key_words)
        for abbreviation, name, category in _CREATIVE_COMMONS
        for text, key_words in (
            (f"Licensed under CC {abbreviation} 4.0.", f"CC {abbreviation} 4"),
            (
                f"Licensed under a Creative Commons {name} 4.0 International License.",
                f"{name} 4",
            ),
        )
    ),
)
