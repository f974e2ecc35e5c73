"""Wording of license texts: grants, conditions and notices that tell a license without its name.

Patterns are in normalised words: ASCII letters lower-cased, one space between words,
no punctuation.  Wording that several licenses share stands under the family's label.
"""

from __future__ import annotations

#: Label: patterns of the license's own wording.
WORDINGS = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute",
        "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract",
    ),
    "apache-1.1": (
        "this product includes software developed by the apache software foundation",
        "the names apache and apache software foundation must not be used to endorse or promote products derived from this software",
        "products derived from this software may not be called apache nor may apache appear in their name",
        "this software consists of voluntary contributions made by many individuals on behalf of the apache software foundation",
    ),
    "apache-2": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
        "see the license for the specific language governing permissions and limitations under the license",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent license",
        "you must cause any modified files to carry prominent notices stating that you changed the files",
        "if the work includes a notice text file as part of its distribution",
        "you must give any other recipients of the work or derivative works a copy of this license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms(?: with or without modification)?",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer",
        "this software is provided by the (?:copyright holders?|regents|author|authors) and contributors as is and any express or implied warranties",
    ),
    "bsd-2-clause": (
        "the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies",
    ),
    "bsd-3-clause": (
        "nor the names? of (?:its|the|their|other) (?:contributors|copyright holders) may be used to endorse or promote products derived from this software",
        "neither the name of the (?:copyright holder|university|author|organization|company) nor the names of its contributors may be used",
        "the name of the author may not be used to endorse or promote products derived from this software",
    ),
    "bsd-4-clause": (
        "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
        "this product includes software developed by the university of california berkeley and its contributors",
    ),
    "gpl-1": (
        "gnu general public license as published by the free software foundation either version 1",
        "gnu general public license version 1 february 1989",
        "the license agreements of most software companies try to keep users at the mercy of those companies",
    ),
    "gpl-2": (
        "gnu general public license as published by the free software foundation (?:either )?version 2",
        "version 2 of the gnu general public license",
        "gnu general public license version 2 june 1991",
        "this license applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license",
        "you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program",
        "if the modified program normally reads commands interactively when run",
    ),
    "gpl-3": (
        "gnu general public license as published by the free software foundation (?:either )?version 3",
        "version 3 of the gnu general public license",
        "gnu general public license version 3 29 june 2007",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "to propagate a work means to do anything with it that without permission would make you directly or secondarily liable",
        "no covered work shall be deemed part of an effective technological measure",
        "you may convey a work based on the program or the modifications to produce it from the program",
    ),
    "gpl": (
        "you should have received a copy of the gnu general public license along with",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "the licenses for most software are designed to take away your freedom to share and change it",
        "this program comes with absolutely no warranty for details type show w",
        "this is free software and you are welcome to redistribute it under certain conditions",
    ),
    "lgpl-2.1": (
        "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1",
        "gnu lesser general public license version 2 1 february 1999",
        "this is the first released version of the lesser gpl",
    ),
    "lgpl-3": (
        "gnu lesser general public license as published by the free software foundation (?:either )?version 3",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
        "you may convey a combined work under terms of your choice that taken together effectively do not restrict modification",
        "an application is any work that makes use of an interface provided by the library but which is not otherwise based on the library",
    ),
    "lgpl": (
        "you should have received a copy of the gnu (?:lesser|library) general public license along with",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license",
        "a program that contains no derivative of any portion of the library but is designed to work with the library",
        "gnu library general public license as published by the free software foundation",
    ),
    "agpl-3": (
        "gnu affero general public license as published by the free software foundation (?:either )?version 3",
        "gnu affero general public license version 3 19 november 2007",
        "if you modify the program your modified version must prominently offer all users interacting with it remotely through a computer network",
    ),
    "agpl": (
        "you should have received a copy of the gnu affero general public license along with",
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ),
    "gfdl": (
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "with no invariant sections no front cover texts and no back cover texts",
        "to make a manual textbook or other functional and useful document free in the sense of freedom",
        "a secondary section is a named appendix or a front matter section of the document",
    ),
    "mpl-1.1": (
        "the contents of this file are subject to the mozilla public license version 1 1",
        "alternatively the contents of this file may be used under the terms of either the gnu general public license version 2 or later",
        "the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party intellectual property claims",
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
        "this source code form is incompatible with secondary licenses as defined by the mozilla public license",
        "all distribution of covered software in source code form including any modifications that you create or to which you contribute",
    ),
    "epl-1": (
        "the accompanying program is provided under the terms of this eclipse public license agreement",
        "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0",
    ),
    "epl-2": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?|version )?2 0",
        "this source code may also be made available under the following secondary licenses when the conditions for such availability set forth in the eclipse public license",
    ),
    "eupl": (
        "this european union public licen[cs]e the eupl applies to the work",
        "the licensor grants you a worldwide royalty free non exclusive sublicensable licence to do the following",
    ),
    "cddl": (
        "the contents of this file are subject to the terms of the common development and distribution license",
        "when distributing covered code include this cddl header in each file",
        "any covered software that you distribute or otherwise make available in executable form must also be made available in source code form",
    ),
    "cpl": (
        "the accompanying program is provided under the terms of this common public license agreement",
        "this program and the accompanying materials are made available under the terms of the common public license",
    ),
    "isc": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software",
        "the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
        "in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use",
    ),
    "zlib": (
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        "this notice may not be removed or altered from any source distribution",
    ),
    "libpng": (
        "the png reference library is supplied as is",
        "the contributing authors and group 42 inc disclaim all warranties",
        "the contributing authors and group 42 inc specifically permit without fee",
        "this copyright notice may not be removed or altered from any source or altered source distribution",
    ),
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "must be included in all copies of the software in whole or in part and all derivative works of the software",
        "unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor",
    ),
    "artistic-1": (
        "the intent of this document is to state the conditions under which a package may be copied",
        "the copyright holder maintains some semblance of artistic control over the development of the package",
        "you may charge a reasonable copying fee for any distribution of this package",
    ),
    "artistic-2": (
        "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed",
        "the copyright holder maintains some artistic control over the development of that package",
        "you are permitted to use the standard version and create and use modified versions for any purpose without restriction",
    ),
    "python": (
        "this license agreement is between the python software foundation psf",
        "psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly",
        "psf is making python available to licensee on an as is basis",
        "psf shall not be liable to licensee or any other users of python for any incidental special or consequential damages",
    ),
    "php": (
        "this product includes php software freely available from",
        "the name php must not be used to endorse or promote products derived from this software",
        "products derived from this software may not be called php nor may php appear in their name",
        "this source file is subject to version [23] 0?1? ?of the php license",
    ),
    "ruby": (
        "you may make and give away verbatim copies of the source form of the software without restriction",
        "place your modifications in the public domain or otherwise make them freely available such as by posting said modifications to usenet",
        "the scripts and library files supplied as input to or produced as output from the software do not automatically fall under the copyright of the software",
    ),
    "openssl": (
        "this product includes software developed by the openssl project for use in the openssl toolkit",
        "the names openssl toolkit and openssl project must not be used to endorse or promote products derived from this software",
        "products derived from this software may not be called openssl nor may openssl appear in their names",
        "this product includes cryptographic software written by eric young",
    ),
    "postgresql": (
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
        "postgresql database management system formerly known as postgres",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary",
        "the author or authors of this software dedicate any and all copyright interest in the software to the public domain",
        "we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors",
        "an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law",
    ),
    "wtfpl": (
        "do what the fuck you want to(?: public license)?",
        "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",
    ),
    "ofl": (
        "this font software is licensed under the sil open font license",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
        "neither the font software nor any of its individual components in original or modified versions may be sold by itself",
        "no modified version of the font software may use the reserved font name",
        "the font software modified or unmodified in part or in whole must be distributed entirely under this license",
    ),
    "odbl": (
        "is made available under the open database license",
        "any rights in individual contents of the database are licensed under the database contents license",
        "contains information from .{1,60} which is made available here under the open database license",
        "allow users to freely share modify and use this database while maintaining this same freedom for others",
    ),
    "odc-by": (
        "is made available under the open data commons attribution license",
        "allow users to freely share modify and use this database subject only to the attribution requirements",
    ),
    "ms-pl": (
        "each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution prepare derivative works of its contribution",
        "if you distribute any portion of the software in source code form you may do so only under this license by including a complete copy of this license",
        "if you bring a patent claim against any contributor over patents that you claim are infringed by the software",
    ),
    "ms-rl": (
        "for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file",
        "you may license other files that are entirely your own work and do not contain code from the software under any terms you choose",
    ),
    "busl": (
        "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work",
        "effective on the change date or the fourth anniversary of the first publicly available distribution of a specific version of the licensed work",
        "the licensor may make an additional use grant above permitting limited production use",
        "if your use of the licensed work does not comply with the requirements currently in effect",
    ),
    "sspl": (
        "if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available",
        "service source code means the corresponding source for the program or the modified version",
        "server side public license as published by mongodb",
    ),
    "elastic": (
        "you may not provide the software to third parties as a hosted or managed service",
        "you may not move change disable or circumvent the license key functionality in the software",
        "you may not alter remove or obscure any licensing copyright or other notices of the licensor in the software",
    ),
    "openrail": (
        "you agree not to use the model or derivatives of the model",
        "use based restrictions as referenced in paragraph 5 must be included as an enforceable provision",
        "licensor claims no rights in the output you generate using the model",
        "you must cause any modified files to carry prominent notices stating that you changed the files retain all copyright patent trademark and attribution notices excluding those notices that do not pertain to any part of the model",
    ),
    "cc0": (
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights",
        "the person who associated a work with this deed has dedicated the work to the public domain",
        "to the extent possible under law .{1,80} waived all copyright and related or neighboring rights to",
        "you can copy modify distribute and perform the work even for commercial purposes all without asking permission",
    ),
    "cc-by": (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution 4 0",
        "which permits unrestricted use distribution and reproduction in any medium provided the original (?:work|author and source) (?:is properly cited|are credited)",
    ),
    "cc-by-sa": (
        "if you remix transform or build upon the material you must distribute your contributions under the same license as the original",
        "the adapter s license you apply must be a creative commons license with the same license elements this version or later",
        "text is available under the creative commons attribution share ?alike license",
    ),
    "cc-by-nd": (
        "if you remix transform or build upon the material you may not distribute the modified material",
        "produce and reproduce but not share adapted material",
    ),
    "cc-by-nc": (
        "you may not use the material for commercial purposes",
        "reproduce and share the licensed material in whole or in part for noncommercial purposes only",
        "which permits (?:unrestricted )?non ?commercial use distribution and reproduction in any medium provided the original work is properly cited",
    ),
    "cc-by-nc-sa": (
        "others (?:may|can|to) remix (?:tweak|adapt) and build upon (?:your|the|this) work non ?commercially as long as (?:they|you) credit .{1,40} and license (?:their|your) new creations under (?:the )?identical terms",
    ),
    "cc-by-nc-nd": (
        "which permits (?:non ?commercial )?use and distribution in any medium provided the original work is properly cited the use is non ?commercial and no modifications or adaptations are made",
        "(?:can|may) download (?:your|the|this) works? and share (?:them|it) with others as long as they credit .{1,40} but they can ?t change them in any way or use them commercially",
    ),
    "public-domain": (
        "(?:the )?authors? (?:hereby )?disclaims? copyright to this source code",
        "no copyright is claimed in the united states under title 17",
        "this work is free of known copyright restrictions",
        "not subject to copyright protection (?:in|within) the united states",
        "may you do good and not evil may you find forgiveness for yourself and forgive others",
    ),
    "all-rights-reserved": (
        "no part of this (?:publication|book|work|document|website) may be reproduced",
        "may not be (?:published|reproduced) broadcast rewritten or redistributed",
        "unauthori[sz]ed (?:copying|reproduction|duplication|distribution) of this (?:file|work|software|material|publication) (?:via any medium )?is (?:strictly )?prohibited",
        "reproduction in whole or in part without (?:written )?permission is (?:strictly )?prohibited",
    ),
    "0bsd": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    "hpnd": (
        "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose is hereby granted without fee",
        "that both that copyright notice and this permission notice appear in supporting documentation",
        "not be used in advertising or publicity pertaining to distribution of the software without specific written prior permission",
        "makes no representations about the suitability of this software for any purpose it is provided as is",
    ),
    "x11": (
        "except as contained in this notice the names? of .{1,60} shall not be used in advertising or otherwise to promote the sale use or other dealings in this software",
    ),
    "json": ("the software shall be used for good not evil",),
    "curl": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied",
    ),
    "beerware": (
        "as long as you retain this notice you can do whatever you want with this stuff",
        "if we meet some day and you think this stuff is worth it you can buy me a beer in return",
    ),
    "classpath-exception": (
        "linking this library statically or dynamically with other modules is making a combined work based on this library",
        "the copyright holders of this library give you permission to link this library with independent modules to produce an executable",
    ),
    "ijg": (
        "this software is based in part on the work of the independent jpeg group",
        "permission is hereby granted to use copy modify and distribute this software or portions thereof for any purpose without fee subject to these conditions",
    ),
    "freetype": (
        "portions of this software are copyright .{1,40} the freetype project",
        "this license grants a worldwide royalty free perpetual and irrevocable right and license to use execute perform compile display copy create derivative works of distribute and sublicense the freetype project",
    ),
    "openldap": (
        "redistributions in source form must retain copyright statements and notices",
        "redistributions in binary form must reproduce applicable copyright statements and notices this list of conditions",
    ),
    "w3c": (
        "by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions",
        "the full text of this notice in a location viewable to users of the redistributed or derivative work",
    ),
    "unicode": (
        "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files and any associated documentation",
    ),
    "commons-clause": (
        "the license does not include and the license does not grant to you the right to sell the software",
        "the software is provided to you by the licensor under the license as defined below subject to the following condition",
    ),
    "afl-3": ("licensed under the academic free license version 3 0",),
    "osl-3": ("licensed under the open software license version 3 0",),
}
