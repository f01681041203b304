"""Templates for common license names and notices, using the official license text."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license. All bracketed key phrases must match."""

    label: str
    wording: str


LICENSE_NAMES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

LICENSE_NOTICES = (
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("agpl", "[SPDX-License-Identifier: AGPL]"),
    LicenseTemplate("apache", "[SPDX-License-Identifier: Apache]"),
    LicenseTemplate("apache", "www.[apache.org/licenses]/LICENSE-2.0"),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("lgpl", "[SPDX-License-Identifier: LGPL]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate("mpl", "[Mozilla Public License]"),
    LicenseTemplate("mpl", "[SPDX-License-Identifier: MPL]"),
    LicenseTemplate("proprietary", "[All rights reserved]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)
