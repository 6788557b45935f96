"""License notices as they stand in texts and file headers, by SPDX identifier."""

_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} General Public "
        "License as published by the Free Software Foundation; either version {3} of the License")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_CC = "This work is licensed under a Creative Commons {} International License"

LICENSE_NOTICES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        f"{_BSD} 3. {_BSD_NAMES}",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", _BSD],
    "BSD-4-Clause": [
        f"{_BSD} 3. All advertising materials mentioning features or use of this software must display the following "
        f"acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAMES}",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        _GNU.format("program", ":", "Affero", "3"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        *(_GNU.format(what, ":", "Lesser", "3") for what in ("program", "library")),
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        *(_GNU.format(what, ";", "Lesser", "2.1") for what in ("program", "library")),
    ],
    "LGPL-2.0": [_GNU.format("library", ";", "Library", "2")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CC.format("Attribution-ShareAlike 4.0")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CC.format("Attribution-NonCommercial 4.0")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", _CC.format("Attribution-NoDerivatives 4.0")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", _CC.format("Attribution-NonCommercial-ShareAlike 4.0")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", _CC.format("Attribution-NonCommercial-NoDerivatives 4.0")],
    "CC-BY-3.0": ["Licensed under CC BY 3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License"],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to this work"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    ],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "GFDL-1.3": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
        "License, Version 1.3",
    ],
}
