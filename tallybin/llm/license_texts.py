"""Names and standard notices used to detect common licenses. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`. `min_score` is the minimum word overlap; 1 requires an exact match."""

    label: str
    text: str
    min_score: float = 1.0


# Aliases for each license, as used in prose and in SPDX tags.
LICENSE_NAMES = {
    "agpl": ("affero general public license", "agpl 3.0"),
    "all-rights-reserved": ("all rights reserved",),
    "apache": (
        "apache license",
        "apache software license",
        "license identifier: apache",
    ),
    "bsd": ("bsd license", "bsd 2-clause", "bsd 3-clause"),
    "cc-by": (
        "cc by 3.0",
        "cc by 4.0",
        "cc by license",
        "creative commons attribution",
    ),
    "cc-by-nc": ("cc by-nc", "creative commons attribution-noncommercial"),
    "cc-by-nc-nd": (
        "cc by-nc-nd",
        "creative commons attribution-noncommercial-noderivatives",
    ),
    "cc-by-nc-sa": (
        "cc by-nc-sa",
        "creative commons attribution-noncommercial-sharealike",
    ),
    "cc-by-nd": ("cc by-nd", "creative commons attribution-noderivatives"),
    "cc-by-sa": ("cc by-sa", "creative commons attribution-sharealike"),
    "cc0": ("cc0 1.0", "creative commons zero"),
    "epl": ("eclipse public license",),
    "gfdl": ("gnu free documentation license",),
    "gpl": ("general public license", "gnu gpl", "license identifier: gpl"),
    "isc": ("isc license", "license identifier: isc"),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "license identifier: lgpl",
    ),
    "mit": ("mit license", "mit licence", "license identifier: mit"),
    "mpl": ("mozilla public license", "mpl 2.0"),
}

GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation"""

# Opening text of the standard notice that each license asks users to include in their work.
NOTICES = {
    "agpl": GNU_NOTICE.format("Affero General"),
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "gpl": GNU_NOTICE.format("General"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "lgpl": GNU_NOTICE.format("Lesser General"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions""",
}

NOTICE_MIN_SCORE = 0.7

TEMPLATES = (
    *(
        Template(label, name)
        for label, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(Template(label, notice, NOTICE_MIN_SCORE) for label, notice in NOTICES.items()),
)
