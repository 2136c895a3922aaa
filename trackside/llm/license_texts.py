"""Text templates for license detection, each paired with its SPDX identifier.

Matching ignores punctuation and case. Long licenses use only their grant, without copyright holders or disclaimers.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("ISC", _ISC),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (f"{code}-only", f"under the {name}, version {version}")
        for code, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"{code}-or-later", _GNU_HEADER.format(name=name, version=version))
        for code, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"{code}-or-later", f"under the {name}, version {version} or later")
        for code, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{code}-4.0", f"under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
