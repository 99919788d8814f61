"""Phrases and notice templates used for licence detection."""

# Maps each phrase to the label assigned when its words appear consecutively in a text.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each label to common names of the licence and distinctive sentences from its public text or standard notice.
TEMPLATES = {
    "agpl-3.0": ("GNU Affero General Public License",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "cc-by-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "cc-by-nc-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "cc-by-nc-sa-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "cc-by-nd-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "cc-by-sa-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
    ),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl-2.0": (
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "reserved": (
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
