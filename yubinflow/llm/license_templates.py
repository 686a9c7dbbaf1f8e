"""Wordings by which texts name their licence, by SPDX identifier.

Short wordings are made from the licences' usual names.  Notices and short
licences stand here in full, long licences in the folder ``license_texts``.
"""

from __future__ import annotations

from importlib.resources import files

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_KEEP = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_AS_IS = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)


def _gnu(name: str, version: str, mark: str = ",", this: str = "This program") -> tuple[str, ...]:
    """The notices that the GNU licences ask for, with and without later versions."""
    start = f"{this} is free software{';' if mark == ';' else ':'} you can redistribute it and/or modify it under the terms of the {name}"
    by = "as published by the Free Software Foundation"
    no_warranty = (
        f" {this} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
    )
    later = f"{start} {by}{mark} either version {version} of the License, or (at your option) any later version."
    only = f"{start} version {version} {by}."
    return later, later + no_warranty, only, only + no_warranty


NOTICES: dict[str, tuple[str, ...]] = {
    "0BSD": (_ISC + ".", _ISC + "." + _ISC_AS_IS),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (_BSD_2, f"{_BSD_2} {_BSD_AS_IS}"),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        _BSD_3,
        f"{_BSD_3} {_BSD_AS_IS}",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software "
        "and this entire statement, including the above license grant, this restriction and the following disclaimer, must "
        "be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless "
        "such copies or derivative works are solely in the form of machine-executable object code generated by a source "
        "language processor.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "EPL-1.0": (
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "GPL-2.0": _gnu("GNU General Public License", "2", ";"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "ISC": (_ISC + _ISC_KEEP, _ISC + _ISC_KEEP + _ISC_AS_IS),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2", ";", "This library"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", ";", "This library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "MIT": (_MIT, f"{_MIT} {_AS_IS}"),
    "MPL-1.1": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author "
        "or authors of this software dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend "
        "this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this "
        f"software under copyright law. {_AS_IS} For more information, please refer to https://unlicense.org",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you "
        "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
        "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be "
        "misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
        "distribution.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}


def _versions(names: tuple[str, ...], short: str, version: str) -> tuple[str, ...]:
    full = [f"{name} {before}{version}" for name in names for before in ("version ", "v", "")]
    return (*full, f"{short} {version}", f"{short}v{version}", f"{short} v{version}", f"{short} version {version}", f"{short} {version} license")


# A name without a version stands for the latest, but GNU licences then allow any.
NAMES: dict[str, tuple[str, ...]] = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD license"),
    "AGPL-3.0": ("GNU Affero General Public License", "GNU AGPL", "AGPL", *_versions(("GNU Affero General Public License", "GNU AGPL"), "AGPL", "3"), "AGPL-3.0 license"),
    "Apache-1.1": ("Apache License 1.1", "Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache 2.0 license", "Apache 2 license", "Apache Software License 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License", "FreeBSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License", "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "BSL-1.0": ("Boost Software License", "Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 license", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal license"),
    "EPL-1.0": _versions(("Eclipse Public License",), "EPL", "1.0"),
    "EPL-2.0": ("Eclipse Public License", *_versions(("Eclipse Public License",), "EPL", "2.0")),
    "GPL-1.0-or-later": ("GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": (*_versions(("GNU General Public License", "GNU GPL"), "GPL", "2"), *_versions(("GNU General Public License",), "GPL", "2.0")),
    "GPL-3.0": (*_versions(("GNU General Public License", "GNU GPL"), "GPL", "3"), *_versions(("GNU General Public License",), "GPL", "3.0")),
    "ISC": ("ISC License",),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": _versions(("GNU Lesser General Public License", "GNU LGPL"), "LGPL", "2.1"),
    "LGPL-3.0": (*_versions(("GNU Lesser General Public License", "GNU LGPL"), "LGPL", "3"), *_versions(("GNU Lesser General Public License",), "LGPL", "3.0")),
    "MIT": ("MIT License", "Expat License", "MIT/Expat license"),
    "MPL-1.1": _versions(("Mozilla Public License",), "MPL", "1.1"),
    "MPL-2.0": ("Mozilla Public License", *_versions(("Mozilla Public License",), "MPL", "2.0")),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib/libpng license"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in _CREATIVE_COMMONS.items():
    for _version, _scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_version}"] = (
            f"CC {_short} {_version}",
            f"CC {_short} {_version} license",
            f"Creative Commons {_long} {_version} License",
            f"Creative Commons {_long} {_version} {_scope} License",
            f"Creative Commons {_long} {_scope} License {_version}",
        )


def _short_wordings(identifier: str, names: tuple[str, ...]) -> list[str]:
    begins = [f"{verb} under {terms}" for verb in ("Released", "Licensed", "Distributed") for terms in ("the ", "", "the terms of the ")]
    return [begin + name + "." for name in names for begin in begins] + [f"SPDX-License-Identifier: {identifier}"]


# What the Affero licence has in place of the same section of GPL-3.0.
_AFFERO_13 = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer
all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity
to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at
no charge, through some standard or customary means of facilitating copying of software.

"""


def _affero(gpl: str) -> str:
    """GPL-3.0 as its Affero variant, which differs in name and one section, and little else."""
    start, end = gpl.index("13. Use with the GNU Affero"), gpl.index("14. Revised Versions")
    parts = [part.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General") for part in (gpl[:start], gpl[end:])]
    return _AFFERO_13.join(parts)


def _templates() -> dict[str, tuple[str, ...]]:
    found: dict[str, list[str]] = {}
    for name in sorted({*NOTICES, *NAMES}):
        short = _short_wordings(name, NAMES[name]) if name in NAMES else []
        found[name] = [*short[:1], *NOTICES.get(name, ()), *short[1:]]
    for file in files("yubinflow.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    found["AGPL-3.0"].append(_affero(found["GPL-3.0"][-1]))
    return {name: tuple(texts) for name, texts in sorted(found.items())}


TEMPLATES = _templates()
