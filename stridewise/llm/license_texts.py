"""Licence texts that are looked up by digest: (SPDX identifier, text).

Short notices stand on a line of their own and passages are paragraphs that only
one licence has; full texts make up a whole document. Copyright lines are left out,
as the lookup drops them. Long texts are kept in ``license_files``, by identifier.
"""

from importlib.resources import files

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

FULL_TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
]
FULL_TEXTS += [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
               for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name)
               if file.name.endswith(".txt")]
# The same texts under a title, as they are often published
FULL_TEXTS += [(name, f"{title}\n\n{text}") for name, title in [("BSD-2-Clause", "BSD 2-Clause License"),
                                                               ("BSD-3-Clause", "BSD 3-Clause License")]
               for known, text in FULL_TEXTS if known == name]
FULL_TEXTS += [(name, f"{title}\n\nAll rights reserved.\n\n{text}".lstrip()) for name, title in [
    ("BSD-2-Clause", ""), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", ""),
    ("BSD-3-Clause", "BSD 3-Clause License")] for known, text in FULL_TEXTS if known == name and text.startswith("Redis")]
FULL_TEXTS += [(name, text.split("\n\n", 1)[1]) for name, text in FULL_TEXTS if name in ("MIT", "ISC")]


def paragraph(name: str, start: str) -> tuple[str, str]:
    """The paragraph of a full text that begins with ``start``."""
    text = next(text for known, text in FULL_TEXTS if known == name and start in text)
    return name, text[text.index(start):].split("\n\n")[0]


def terms(name: str) -> tuple[str, str]:
    """The conditions of a BSD licence, without its disclaimer."""
    return name, next(text for known, text in FULL_TEXTS if known == name).split("\n\nTHIS SOFTWARE")[0]


GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the
GNU {kind}General Public License as published by the Free Software Foundation; either version {version} of the
License, or (at your option) any later version."""
CC_TERMS = paragraph("CC-BY-SA-4.0", "By exercising the Licensed Rights")[1]

PASSAGES = [
    paragraph("MIT", "Permission is hereby granted"),
    paragraph("ISC", "Permission to use"),
    terms("BSD-2-Clause"),
    terms("BSD-3-Clause"),
    paragraph("Apache-2.0", "Apache License"),
    paragraph("Apache-2.0", "Licensed under the Apache License"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses
this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""),
    paragraph("GPL-1.0-only", "GNU GENERAL PUBLIC LICENSE"),
    paragraph("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE"),
    paragraph("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE"),
    paragraph("LGPL-2.0-only", "GNU LIBRARY GENERAL PUBLIC LICENSE"),
    paragraph("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE"),
    paragraph("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE"),
    *[(f"{'L' * bool(kind)}GPL-{version if '.' in version else version + '.0'}-or-later",
       GNU_HEADER.format(work=work, kind=kind, version=version))
      for kind, version in [("", "2"), ("", "3"), ("Lesser ", "2.1"), ("Lesser ", "3"), ("Library ", "2")]
      for work in ("program", "library", "file", "software")],
    paragraph("MPL-2.0", "Mozilla Foundation is the license steward"),
    paragraph("MPL-2.0", "This Source Code Form is subject to the terms"),
    paragraph("CC0-1.0", "The laws of most jurisdictions"),
    *[(f"CC-{code}-4.0", CC_TERMS.replace("Attribution-ShareAlike", name)) for code, name in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]],
]
