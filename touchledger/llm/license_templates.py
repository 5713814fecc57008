"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

# The grant, conditions or standard header of each license.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_LICENSE_TEXTS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.
    """,
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions:
    """,
}

# Phrases that follow "released", "licensed" or "available" in a one-line notice.
_NOTICES = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "BSD-2-Clause": "under the BSD 2-Clause License",
    "BSD-3-Clause": "under the BSD 3-Clause License",
    "CC0-1.0": "under CC0 1.0",
    "ISC": "under the ISC License",
    "MIT": "under the MIT License",
    "MPL-2.0": "under the Mozilla Public License 2.0",
}

# The titles and versions of the GNU licenses.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}

# Creative Commons license terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")


def common_licenses() -> list[tuple[str, str]]:
    """Return (SPDX identifier, template text) pairs. A license can have multiple templates."""
    templates = [*_LICENSE_TEXTS.items(), *_NOTICES.items()]
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            base_id = f"{family}-{float(version)}"
            templates.append(
                (f"{base_id}-only", f"under the {title}, version {version}")
            )
            templates.append(
                (
                    f"{base_id}-or-later",
                    _GNU_HEADER.format(title=title, version=version),
                )
            )
    for kind in _CC_KINDS:
        full_name = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        for version in ("3.0", "4.0"):
            templates.append((f"CC-{kind}-{version}", f"under CC {kind} {version}"))
            templates.append(
                (f"CC-{kind}-{version}", f"Creative Commons {full_name} {version}")
            )
    return templates
