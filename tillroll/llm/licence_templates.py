"""Texts of common licences and of the notices that refer to them, by SPDX identifier.

Whole texts are the files of the folder ``licences``. A text alone doesn't
allow later versions, so those of the GNU licences are named ``-only``.
"""

from importlib.resources import files

TEXTS = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
         for f in sorted(files("tillroll.llm").joinpath("licences").iterdir(), key=lambda f: f.name)
         if f.name.endswith(".txt")]

GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
       ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
GNU_NOTICES = [(f"{name}-{kind}", notice.format(title=title, version=version))
               for name, title, version in GNU for kind, notice in [
    ("or-later", """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {title} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""),
    ("only", """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {title} Public License as published by the Free Software Foundation, version {version} of the
License."""),
    ("only", """This program is free software; you can redistribute it and/or modify it under the terms
of the GNU {title} Public License version {version} as published by the Free Software Foundation."""),
    ("only", "This work is licensed under the GNU {title} Public License, version {version}."),
]]

CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
CC_NOTICES = [(f"CC-{name}-{version}", notice) for name, title in CREATIVE_COMMONS
              for version, area in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                                    ("4.0", "International")]
              for notice in (f"This work is licensed under a Creative Commons {title} {version} {area} License.",
                             f"Licensed under CC {name} {version}.")]

TEMPLATES = [
    *TEXTS, *GNU_NOTICES, *CC_NOTICES,
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related
or neighboring rights to this work."""),
]
