"""Default templates for licence names and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a licence.

    An ``exact`` template must match word for word; other templates allow fuzzy matches.
    """

    label: str
    text: str
    exact: bool = False


# Names of the four common licence families.
FAMILY_NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Names of specific versions, variants and other licences.
OTHER_NAME_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved", exact=True),
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("gfdl", "GNU Free Documentation License", exact=True),
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template("apache-2.0", "Apache License, Version 2.0", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd", "BSD License", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by", "Creative Commons Attribution", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("apache", "SPDX-License-Identifier: Apache", exact=True),
    Template("bsd", "SPDX-License-Identifier: BSD", exact=True),
    Template("gpl", "SPDX-License-Identifier: GPL", exact=True),
    Template("mit", "SPDX-License-Identifier: MIT", exact=True),
)

# Opening grant clauses of the standard licence notices.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gnu-notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
