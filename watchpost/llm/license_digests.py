"""Digests of whole licence texts, by SPDX identifier.

Each is the SHA-256 of the canonical form of `licenses.canonical`. Texts count with
and without their appendix on how to apply them, and with the usual addresses of the Free
Software Foundation. A change of the canonical form needs new digests.
"""

WHOLE_TEXTS: dict[str, list[str]] = {
    "Apache-2.0": [
        "0b8c1a9e0ec99ab3b27e123e667fe4843df4dd7e6c667ccdc634dd6878c5dd6c",
        "4580e5390400d27df89edd0617548ac0e66eaa029f6e07cf98aac9cd100b3a37",
        "67e6c9864a42fc797b7f0244a9e5402dbe5d51fd1cbfdbca4f454f8892ab077d",
        "84ed161685d232dab5187a7a7101279668d583e8fcead2d41433e4fd4a1dbe68",
    ],
    "CC-BY-SA-4.0": [
        "22eb7863250ca2ea1320063cae5b63cb201685b4cd493942f87c27be3098a5d6",
        "4dd2d8faa991a43111f73718974d1a9133ba1453cd76d174da75d163e35fa974",
        "8721697c8796e3ca83d1366740f03e7fa90872bdcb2e655f1a517076e6f35f6d",
        "950c2b2c33a1de60c3133f142e5147884e88a7d0afc27d1a5d891c6cea1e3cac",
        "e1f1fab3b666d66bbeb2924c209f12f48c9b0da6f9e9fac2d7963be64ce9133f",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GPL-1.0": [
        "15fe509fd1670a4bc6550cdf22d98a22b6a704dffdc04f78773ee816bc189a8c",
        "279987e5b4fbc129575445f4b90d696cf8aece2c0747ab53fac60e2b3085294a",
        "2922a6c5465bb5e85c815530eac3fb465c2e2b47792476b05b5a445995a06db8",
        "2f63911c9c4734b0223210fa113db3e7df3f58bd206e0bc7753dc10d5d5684c4",
        "367a6b5a7d60e3a60a3610a7937a624ad6f8d97fafd8fc62b98b13e2bd31c724",
        "36ec0f2bf11f071366c3c9ba0c35c1d2b47aa2d1eba6dafad04f9688774d8907",
        "396189229f883e6d532789c21716c428a2b69eca7157d34a13e6061d5e0a27af",
        "444b4c04dac73b733048485ddb8170579446a51fc8e3ee08782b92502dd3d12b",
        "5268e65aff015dc9e2e31af85cbc985612ed5643ca9fcc67ea53057700545ae4",
        "551f7eeed97f9ed5deb368e9c30caca5034d5f84aa999d5e8221f197ef53c02d",
        "5842b52ceb844de1201fed26a46a7d76beb66cd0c286c65d4437ae2fa114e63f",
        "5ded46d775fc985df877cf7813481ef515fda58aa6fc3c944ec08fea69e6f5ac",
        "5fde394db77526165871180a7efe5e713e7a5623b2a52c2dc0e45f2b39a4f1e7",
        "65b4b3b29450bd03e8c40059d19f4a07ea1a26336ac274e3e82ec4e7518b611a",
        "6ae1b69a12d592119232442f6cf32b3c6c1b6b6e10f84628fa79a408a8010766",
        "6b83a349a3012ea704d6f3aaa604c0ef0e3f4ba9e02bddf7521933610729f85a",
        "74d0cd23803c9754c36f6ca0e1af411b418ed6b6564e757472bf0d870a1b5d1b",
        "7a3d02e259438755578d796106c4f604a4c0080738468b8d11ee923fa8e17f9f",
        "7eae9082d3ed21153af9d114a0dbf77aeb695cc2daffbea2df8cd1d407594cf6",
        "7f24ee48d168a0a9dab0a9a812e3bd5ae5d062d34509946a19e002affe74bad1",
        "939770c01b0701bd09f7a09ae714611456e2bdfe8e6442c7dcd58a442018e68a",
        "aa00d41b319c6dfe6463bdf146e34684275cd3634514d4769fc5b353026e6fd9",
        "af019eafcb43f71bb86cdb423755a350f4cdb3f2d77cef97365f43a29f8be7dd",
        "af30c0af27b90ec812acdb040f3dcc944a87cd893456690efe35063f39e3eeeb",
        "b494f459f234a00fabc27a493ad6e2539aab13b84b31dc843a1b196992496ac7",
        "d4700175993d5644375fc53b8c00c2bef90819b93c3c405a980a004ba9c20ba9",
        "d7098210c9a5ec526933e54b38d608a6b53d39fa1e2b00837a7875c9d0dc0b69",
        "ea6562de7cb3ad272ef8d387f29dbd38ea76c37250881a4230487f43a2ae249f",
        "ec8a6b7d70e9f225b63d3962ed5b4721373f5535d7b967a06722b0d621f6892a",
        "ff804e129f7073eb0e18c24e93e0ec8500c98e06c9b743b7eb1453426f9b1b50",
    ],
    "GPL-2.0": [
        "0b6bc646ae6894293a46b09fdb26cac8f1de5c02ab233a3b4ee414483b78c30b",
        "1551b61aa183f987ecceedd8966ec1e9b2da3848f8862c2adedc0d82f41904ca",
        "17191e3ea4f31effe9815ccc8f65b5ac550606320e016ae896b8339a95eded7c",
        "18843ee830c71ca553915cfe3cf60b2640d35101aa4b68c196de8b8edb4b1093",
        "1d08d87b0e4b33276a732e8aa82d4c6a42ced19ef7813ae37bd4010085e0727c",
        "20d3c54bf381b7d59095f7b1576d8a1a9854e4710c2523be8cb20a6bfe2f9081",
        "23f95a53b674e727d0acb4018a03e35a40d6cff5cb7b6518296fd2e6ac46a394",
        "2cafd97fd00bbc71467851cbb0a12e0e0668b9baa165834ff9c4974b36490ac6",
        "331b500eb3c5ee796906547305df82fff4a35b3aa03c1d3ea84d32078292b2e6",
        "33a6a3ab7fd5012a31c4d53599504c7de56277e524c8644dec208d551ef574cd",
        "3417cbb2eff31449ef59fb4fa39617b054b54a1a1a78feddda8db150e8c361e5",
        "448cf8c5c0971f72c82bb38d9ddaa10b773a02e96799f6ee8ade3a5c7ddb3161",
        "559fef404a2c89765e6a1268fa34f848da96eed64711182fa8fe498e36af4bf4",
        "6b84d2d73ef579b698b0650302f49fe825af6c86d8eab16966b13f487680dcb4",
        "72b6bdcd2480bbb8a19beef156bc1be85e5b4e6c96ffb7de0ccb4ca11bd23fa5",
        "8d657eea7cb55320b5a1f94aae724b61dd96d5bbef37505b32f0c80ec1f15cca",
        "92521db54aba1fc36a5c9651e9de70d06208907c1bfdb280a36c51f7e9f94335",
        "a6872b11d68200b8735efd98cecfb1fe3b649ea2e335695e991eef621c16f7de",
        "b2ee1575f6c71f82554951c67686d7bd064cbabc2097b6c3366908b88c2c0dbf",
        "bbceda32bab123a018c60cf4173e9972456bcfbe078082dff55d64e875641b9b",
        "c3b585900e4457a56b8c06ae846d32b29a342fca98773d897953ec9029c9fda7",
        "c67cc53030ae25fe2e2f0143b59060eca5ad89da8d2beca1445641234d29fc88",
        "d2138cd5306e0914533fdffda56d81781eb672b673c49082d5828c6f00f6bc0b",
        "d3202b69e0dd53f7056f827119db298e0fff195fefd77fcc0a3ee5676b7005eb",
        "de21b8f27871726ab613b840c13316f98e3b3622f76ce717724e4a3cb913a75b",
        "de9c22498d414536c36f293937dd7accde1768d6148210bdb4a69a09a9ad2da4",
        "df79f70efbb6826ae2a8203342dd8d3410196fb7392f5f185321014fa97eb591",
        "e5c28a27368c2a5b4ca8ee3dc31997157f0b41544e8761e78a3c01abe69c5448",
        "e9c8c1142c2fc51f334d02ff7515749793fe67252cecfd480a300475eef05677",
        "fd926465967ebd84f74121504e1a9d45faa33b2ccf7012842b2f0c4cc06fb991",
    ],
    "GPL-3.0": [
        "0bfab56d550b40daa734fad2386cb4caf8527e34ff33eb85cf0f1a0aefbf5699",
        "f6e910952ff4741eb305128d599e488c6d0d321ffd70cd65bac3a2743fd8c8d3",
        "fd244affceabf1aea02097200da920fc96ba3907d5b5d5d70b75b320fcd6b3dc",
    ],
    "LGPL-2.0": [
        "07c612f17bbc93bc8ed093ec340f3c03ddf0728deb10b2ebd5f493eaffd8b957",
        "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2",
        "09bda551cd6a1058f0e9053b4e2fcc0bfb193e8bb1e1485734c5113235b4a30d",
        "174096f24505838e2a4e173a5d992c9e7df6868058cd717b8ff14acdfea2461e",
        "2652838d994cbfd49626674c95d3dd21f6f86da9dcd7b97e2a33347147ba5323",
        "3340cd30939838fc745f0bd249ad98fc0eae225d57b1637a16ff698bacf29da4",
        "3ae4207a52e1b2dbbd145f107fb1a3c5d6be5bd6213fab530d13079a1c63a062",
        "3c503e1843d56bee44590ba959b2a745cf954688aa5dd285043d139d8c3e6cd6",
        "41668f15934b931e3195029a86f2df1501368270498784e195255f6d54a39e25",
        "424e432c27327b8d35e98c2b1eaa78894fe481936d0a6e131965d121f02014c7",
        "4267d994f8c02ca4ef8e1b0ff4cbc23bbd6e3a92e635af26765abcc108701db7",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
        "49a930ae03864d02af72229d9849a28b3bdb7d5514526e502c30862791795300",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b",
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "8c648716b88b6941e2824ea96d9c5d3cc04a54d898e1ba1951f4b036d1e1c02c",
        "936a588bb1009e44458df031e357a1bd578011d93130713c96bbd41e9f741afb",
        "96c47047421b3be5cae9a68c75f37fdcf07945fba0a1d6db6a3b57f9c70f75a0",
        "bdb969a377f6160f4ad0ed61171a77004650a9c2517d62828be29f35b6bf6b31",
        "cbc927caf696ef44b2fbebe29ffa45a5fccf0a64c78f2b85678a11032ebb3318",
        "d40504a2bf1a1a86ee76e642ced31126577d21774b1ac0a222ce730ec78d7108",
        "d7cd126a3fd54675b348aac5145ccaf04f682599085f65110497006e7ee3c787",
        "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1",
        "eb4ec6bed90e3088bfacc1cbe07fc6557ff0abb18e639842ba8c3199af8021f2",
        "efe55a938a61c4a37a0586d48a0ba7d2dd994fb2c79982bf1a38c2d6d2635a80",
        "f6f787a756b0ee346078680aaf1b61890be68459d8177b6c3193d90b16ffbfd5",
        "fc16ef612a0d38b3d2547e73d268f80e35533b6b5145c90b5ce6c5e20725eed8",
        "feb45efa998ac9d6ca85b1b2b7dfb124a14b1e88f579d2de38fe3a7970ce7380",
        "ffdfb0c3836ae8262b4a25b89b57bc9cab0b9408a45761835eb5adeb1436d2ed",
    ],
    "LGPL-2.1": [
        "0ad97c1784ae335486d39a58a02e20a40202ee28f929bdc3348bcd5fd0d0ef76",
        "0de2e3ba00ed5f309ce9d71663e50ea414063f6e46865f2d80d4ad038f268c87",
        "1d2a09e288311515cd0682b55db758224412a4901ca0578bf16420229d5190c4",
        "2167e90b340ba30d43bce11ff8a37691de36c1338938d9103ba5d2a98148c8f3",
        "3bde1ca18489d8594a2c0c04b5ae1003c1795d1680675f4ef758325e1e1c3169",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "49a0ed04ad7b220d081061d5464f9adfa3b16a8bce728f0a180aca1e8ef2cfb3",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "4f163e21ac81a5bb5b92c19ede75a32428e1338af052850b5a7c1162f56ca800",
        "5b54fdb7a993ae99f24f01be13697d25ee0d1df7d53de12d7804d54c48c4e35f",
        "5c42345581e1857951a2f5c540eae7981a9540e2d41028f448a195bb48dd33f0",
        "60a7cffb96f4e60901ee7141ab7f55fafc6e3a62760775527553aed001ff4500",
        "7e2bfdc233302959747e06ca79f7f3296a92a5b02f60192d67a2033a452dc58e",
        "7f0a3d106f1cb3a1e9ae4cd6df782ff921922695ab7e1df4b18b75f12eab77a1",
        "834a8f2702380689b08140195eb47f491fb3ca05f05c32de64fc0cf44ec97699",
        "85d6364ae4e814a81428aab6e5ce109339f31be005d685f9585b35ac19d730e0",
        "925c28788af11361f32b5b10dbeb4454be64e8448ed4a7c0926618a5d8a85bfb",
        "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47",
        "a5b2113baa878eefdbc08e2e16188423d5fa03025a7859924ef8ec97a5156cb9",
        "a6742add8db4ff9ba6917da0bd1f95927436acfd65ae81933f1e9a859d38d9fa",
        "b3de6e6f4377549f6ee2b737203403c9e0e029d49f0433e62a4ab6ee7a5329f2",
        "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
        "d00d08192018b2217de04b223449941a18a7cb07d0c025393948065a12eb0fb2",
        "d74192112ac3ebfda43d95b00bb6283b702a7bac4798d3fc302cb15c3fd4ba59",
        "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421",
        "e8379077377b4f1cf6d306654dca012e99fec5e9a13474071c353ba3557fc48b",
        "e8569a0bd486071c6889615f7a331a9c15914f9f684e92e729d2b90d5bed08f9",
        "f0909e090ddd486af8e6237f75fa5638bbab6916055cdd1f044c3990083a26c9",
        "f8d80fcf59f60a1a7d285ba160b1064d11ec038b8cdf901e8c156773ab109c35",
    ],
    "LGPL-3.0": [
        "af4f466bab5554afad60c219ff8bf29eddb00df6ef0f1fcf73fa05ad4b3289f5",
    ],
    "MPL-1.1": [
        "fcb579371133afd771fed87cd5d8c6dc5648746c9945d4adf08ec5c79aba5c61",
    ],
    "MPL-2.0": [
        "2cec6f733aa157c2d0b72e9669f75ca354f332218fcb5a3a885931f385272a04",
        "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9",
    ],
}
