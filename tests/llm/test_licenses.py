from tallyspark.llm import licenses

# Texts made up for the test, around the real wording of licences.
BSD = """
 * Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
NAMES = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
 * or promote products derived from this software without specific prior written permission.
"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement:
 *    This product includes software developed by Nobody.
"""
DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.
IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM ARISING FROM THE SOFTWARE.
"""
GRANT, NOTICE = licenses.SENTENCES["mit-grant"] + ":\n\n", licenses.SENTENCES["mit-notice"] + ".\n\n"
ADDED = "The Software must not be sold on Sundays.\n\n"
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""
CASES = [
    (BSD + ADVERTISING + NAMES, ["BSD-4-Clause"]),
    (BSD + NAMES + "This software is provided by Nobody ``as is'' and any warranties are disclaimed.", ["BSD-3-Clause"]),
    (BSD.replace("2. Redistributions in binary form must", "2. Redistributions on paper must"), ["LicenseRef-modified-BSD"]),
    (GRANT + NOTICE + DISCLAIMER, ["MIT"]),
    (GRANT + NOTICE + DISCLAIMER + "The software must be started first.\nIt is provided as is.", ["MIT"]),
    (GRANT + NOTICE + "The Software shall be used for Good, not Evil.\n\n" + DISCLAIMER, ["JSON"]),
    (GRANT + NOTICE + ADDED + DISCLAIMER, ["LicenseRef-modified-MIT"]),
    (GRANT + ADDED + NOTICE + DISCLAIMER, ["LicenseRef-modified-MIT"]),
    (GRANT + DISCLAIMER, ["LicenseRef-modified-MIT"]),
    (ZLIB, ["Zlib"]),
    (licenses.SENTENCES["boost-grant"] + ":\n\n" + licenses.SENTENCES["boost-notice"] + ".\n" + DISCLAIMER, ["BSL-1.0"]),
    ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)", ["BSL-1.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0-only"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: (MIT AND BSD-3-Clause)\n", ["BSD-3-Clause", "MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", ["GPL-2.0-only WITH Linux-syscall-note"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only WITH Nobody-exception */", []),
    ("# SPDX-License-Identifier: GPL-2.0+\n", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later OR MIT\n", ["GPL-2.0-or-later", "MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Words without an end\nReleased under the MIT License. More.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 2.0.1.", []),
    ("Ends.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("This work is licenced under the GNU General Public Licence, version 3 or later", ["GPL-3.0-or-later"]),
    ("x | y |\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("This data is available under the terms of the Creative Commons Attribution-ShareAlike 3.0 License.", ["CC-BY-SA-3.0"]),
    ("// SPDX-License-Identifier: BSD-2-Clause\nint x;", ["BSD-2-Clause"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + NAMES, ["BSD-3-Clause"]),
    (BSD + NAMES.replace("the copyright holder", "Google Inc."), ["BSD-3-Clause"]),
    (BSD + NAMES.replace("the copyright holder", "the Université of Nowhere, Dept. 5,").replace("its", "their"), ["BSD-3-Clause"]),
    ("Foo is licensed under the MIT License", ["MIT"]),
    ("See below.\nThe foo.js 1.2 library and its (few) tools are licensed under the MIT License.", ["MIT"]),
    ("Foo is not licensed under the MIT License.", []),
    ("x\n" + " " * 90 + "Released under the MIT License" + " " * 60 + "*\n", ["MIT"]),
    ("/" + "*" * 78 + " Released under the MIT License. */", ["MIT"]),
    (GPL, ["GPL-3.0-or-later"]),
    (GPL + BSD, ["BSD-2-Clause", "GPL-3.0-or-later"]),
    ("MIT License twice. Released under the MIT License. Released under the MIT License.", ["MIT"]),
    ("The end.\nAll rights reserved.", ["all-rights-reserved"]),
    ("All rights reserved. Released under the MIT License.", ["MIT"]),
    ("They were released under the bridge. All rights were reserved.", []),
    ("word " * 200_000 + ".\nReleased under the MIT License.", ["MIT"]),
    ("." * 300_000, []),
    (None, []),
    ("", []),
]


def test_licenses(spark):
    rows = [(i, text, "clash") for i, (text, _) in enumerate(CASES)]
    got = licenses.with_licenses(spark.createDataFrame(rows, "id int, text string, licenses string"))
    assert got.columns == ["id", "text", "licenses", "license_sentences"]
    assert {r.id: sorted(r.licenses) for r in got.collect()} == {i: want for i, (_, want) in enumerate(CASES)}


def test_sentences_in_order(spark):
    rows = [("Licensed under the Nowhere License. All rights reserved.\nReleased under the MIT License.",)]
    got = licenses.with_licenses(spark.createDataFrame(rows, "text string")).first()
    assert got.license_sentences == ["unknown", "reserved", "says-MIT"] and got.licenses == ["MIT"]


def test_no_rows(spark):
    assert licenses.with_licenses(spark.createDataFrame([], "text string")).count() == 0
