"""Templates for common license notices, labeled with SPDX identifiers."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Every template contains at least one word that starts with one of these prefixes.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "permission",
    "reserved",
    "redistribut",
    "released",
    "distributed",
)

# Words that change a notice's meaning if added or removed: negations and license names.
CRITICAL_WORDS = frozenset(
    "no not non never only except without "
    "affero apache bsd gnu isc lesser mit mozilla "
    "attribution nc nd noderivatives noncommercial sa sharealike".split()
)

# Standard notices, taken from each license's text or its recommended header.
_STANDARD_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary": "All rights reserved.",
}
_THIRD_BSD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""

# License families, their common names, and the prefixes used to build one-line notices.
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERM_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_OTHER_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
]
_NOTICE_PREFIXES = ["Licensed under", "Released under", "Distributed under"]


def build_standard_templates() -> list[Template]:
    """Build templates for each license's standard notice, if any, and its one-line notices."""
    notices = list(_STANDARD_NOTICES.items())
    notices.append(
        ("BSD-3-Clause", _STANDARD_NOTICES["BSD-2-Clause"] + _THIRD_BSD_CLAUSE)
    )
    names = list(_OTHER_LICENSE_NAMES)
    for spdx_id, name, version in _GNU_LICENSES:
        notices.append((spdx_id, _GNU_NOTICE.format(name=name, version=version)))
        names.append((spdx_id, f"the GNU {name} Public License, version {version}"))
    for terms, version in product(_CREATIVE_COMMONS, ["3.0", "4.0"]):
        full_name = "-".join(_CC_TERM_NAMES[term] for term in terms.split("-"))
        names.append((f"CC-{terms}-{version}", f"CC {terms} {version}"))
        names.append(
            (f"CC-{terms}-{version}", f"a Creative Commons {full_name} {version}")
        )
    for (spdx_id, name), prefix in product(names, _NOTICE_PREFIXES):
        notices.append((spdx_id, f"{prefix} {name}."))
    return [Template(spdx_id, " ".join(text.split())) for spdx_id, text in notices]
