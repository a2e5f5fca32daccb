"""Hand-written licence notices with real-world wording. The copyright holders and projects are fictitious."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICES = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": [
        "MIT"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nuse std::io;": [
        "Apache-2.0",
        "MIT",
    ],
    "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND Zlib */": [
        "GPL-2.0",
        "Zlib",
    ],
    "Name: quill\nLicense: MIT\nRequires: ink": ["MIT"],
    '{\n  "name": "quill",\n  "license": "ISC",\n  "main": "index.js"\n}': ["ISC"],
    "Licensed under CC BY-NC 2.0.": ["CC-BY-NC-2.0"],
    "Copyright 2020 Acme, all rights reserved.": [ALL_RIGHTS_RESERVED],
    "© 2019 Quill & Sons | All Rights Reserved": [ALL_RIGHTS_RESERVED],
    "Copyright (c) 2011 Beispiel GmbH - Alle Rechte vorbehalten": [ALL_RIGHTS_RESERVED],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.": [
        "CC-BY-SA-4.0"
    ],
    "Content is available under CC BY-NC-SA unless otherwise noted.": ["CC-BY-NC-SA"],
    " * This program is free software; you can redistribute it and/or modify\n"
    " * it under the terms of the GNU General Public License version 2 as\n"
    " * published by the Free Software Foundation.": ["GPL-2.0"],
    "# Quill is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
    "# Public License as published by the Free Software Foundation, either version 3 of the License, or (at your\n"
    "# option) any later version.": ["LGPL-3.0"],
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT": [
        "CC0-1.0"
    ],
    "   GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright (C) 2007": [
        "LGPL-3.0"
    ],
    "\n   GNU Free Documentation License\n    Version 1.3, 3 November 2008\n\n\n Copyright (C) 2000": [
        "GFDL-1.3"
    ],
    'The contents of this file are subject to the Mozilla Public License\nVersion 1.1 (the "License"); you may not use '
    "this file except in compliance with the License.\n\nThe Original Code is Quill.\n\nThe Initial Developer is Acme. "
    "Portions created by Acme are Copyright (C) 1999 Acme. All Rights Reserved.": [
        "MPL-1.1"
    ],
    "// Copyright 2018 The Quill Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": ["BSD"],
    "This is an open access article distributed under the terms of the Creative Commons Attribution License (CC BY), "
    "which permits unrestricted use.": ["CC-BY"],
    "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution-Noncommercial-"
    "No Derivative Works 3.0 Unported License.": ["CC-BY-NC-ND-3.0"],
    "This source code is licensed under the Apache 2.0 license found in the root directory.": [
        "Apache-2.0"
    ],
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": [
        "BSL-1.0"
    ],
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
    "v1.0 which accompanies this distribution.": ["EPL-1.0"],
    "Quill is dual-licensed under the MIT and GPLv2 licenses.": ["GPL-2.0", "MIT"],
    "Photo by A. Quill (licensed under CC BY-ND 2.0)": ["CC-BY-ND-2.0"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "OFL-1.1"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
}

NON_LICENCE_MENTIONS = (
    "The bridge was built under MIT supervision.",
    "This library isn't licensed under the GPL.",
    "If your code is released under the MIT License, anyone may sell it.",
    "The first version was released under the Apache License 2.0.",
    "The suspect was released under investigation.",
    "Prices are subject to change without notice.",
    "Driver's license: required",
    "The treaty leaves all rights reserved to the states untouched.",
)
