"""Digests of the canonical forms of long licence texts, as `licenses.digest` makes them.

Each text with and without its copyright lines, with and without its closing advice on use, with
http and https links, and with the present and the former address of the Free Software Foundation.
The texts are those that Debian installs in /usr/share/common-licenses.
"""

DIGESTS = {
    "Apache-2.0": [
        "37599287c15c2f2ec060c3c3b55bdf69e3bc7a8aeeb9cd57e18800088789538a",
        "65bfb6f56a10dc6dd6135cf4adeee0f5bc238b3d404067ac48dbf48c0ced3b32",
        "769f6cd740fe13ac62c8d735e4f75a44231f944dc392325d819290d7fb6b07e1",
        "95f35d79ea3bab75c250549d6a03cef242e0547d78c99e26fcede49936fb0184",
        "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2",
        "ed44d69699f98d45c0c3e52ef4574fb05d6045eb6e2cd0e5e3810f6177e87f84",
        "ef9aa6097e8b8724e8bedf9a9a264cbc3142b55ef97f3c3f079b7aa1aeac425c",
        "f45538b138cf9aea39fa205de037a0bede8305e68281650e7ab809a8b3ebb2f0",
    ],
    "BSD-3-Clause": [
        "3d151449461c0c776e892a4dc41cac0d251eb00c9fc49d2d48802d9bed818fe9",
        "ede163f2edeebd1d089aa16b5c070d0cb609da9e4b54694c28813a0d4b3cbb7a",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GFDL-1.2": [
        "1ddc89c0156c2ee82cc9b21f23643775da01933a55d363b3f7075e4e322cd1c5",
        "292b028a70f5d02d8af35de86bccfece18261230f118b98e599872b0762a48a4",
        "4bec76f27f2bbbf8f4f9d121d330eb3657cb4297ef50f8ead8668e0f46ba1d78",
        "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71",
        "61501da4fb94cceda16cd9affa2c77a91451ac2041c3baac644d4090c86855de",
        "915561db8eb69b9193eeb710593d298365e0c52787feb731c684977d5b417af7",
        "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60",
        "c0351722e18c6da23a6bc9df6a4f68841a63bce10acbdd182ee280fdae377e10",
    ],
    "GFDL-1.3": [
        "93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6",
        "9c5ce247c584edabcc67759e6b66e362b9edb8815ce8209f9106e3a0c9a05581",
        "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826",
        "cdf3d9ad52a468f1e3a38b3cd70b6b38978b4acbb41cceee134bf4e2e6168fe4",
    ],
    "GPL-1.0": [
        "113c9f143930d55727a2a62fd203b865910e3acaa4a6e1b493a10120a6632505",
        "279987e5b4fbc129575445f4b90d696cf8aece2c0747ab53fac60e2b3085294a",
        "444b4c04dac73b733048485ddb8170579446a51fc8e3ee08782b92502dd3d12b",
        "6ae1b69a12d592119232442f6cf32b3c6c1b6b6e10f84628fa79a408a8010766",
        "74d0cd23803c9754c36f6ca0e1af411b418ed6b6564e757472bf0d870a1b5d1b",
        "8a9ccb74f73e459deea9ab73828583de1cd66754c9f8f0699cd2117a96b6b58c",
        "a1054cfe27555b7ea4161a42557dde958e160220d0bbf1a5130d4ce80d73ee87",
        "a192b46e9f9b36876d0a400e56a75835f94bba1fb63f923e790469df0ce92cdc",
        "af30c0af27b90ec812acdb040f3dcc944a87cd893456690efe35063f39e3eeeb",
        "c9746a87320445e62ccd8c903121042051d1b0e854ff8394173f4f8412034746",
        "ec8a6b7d70e9f225b63d3962ed5b4721373f5535d7b967a06722b0d621f6892a",
    ],
    "GPL-2.0": [
        "1225d02cd36c293fc65ff6aedbed342e33fbb6ff556bc49cb670a60b6992e8c3",
        "1551b61aa183f987ecceedd8966ec1e9b2da3848f8862c2adedc0d82f41904ca",
        "331b500eb3c5ee796906547305df82fff4a35b3aa03c1d3ea84d32078292b2e6",
        "39dd570c4227ae232c49f17222ae37b3921380a6bcf863831b6dcb27db86d71d",
        "448cf8c5c0971f72c82bb38d9ddaa10b773a02e96799f6ee8ade3a5c7ddb3161",
        "474244d3325b7f14d187ec468c511ad2c3fdd6b2b3265af56f8bf804590b3a13",
        "7ce26c9388f0365022d35ab0f0b109d013fde5344f39812f3a7f103d9b187bec",
        "8d657eea7cb55320b5a1f94aae724b61dd96d5bbef37505b32f0c80ec1f15cca",
        "92b760016a43c93aca620d59e480f7ee33a2772cc1afbaa8c830ff5aa0d98421",
        "c67cc53030ae25fe2e2f0143b59060eca5ad89da8d2beca1445641234d29fc88",
        "d63dfb06fd0203f872ebc5138b2aa251c39c0d2eb12884723d0ff9ccb64009d4",
        "e9c8c1142c2fc51f334d02ff7515749793fe67252cecfd480a300475eef05677",
    ],
    "GPL-3.0": [
        "0472008b2e64866eb1db6471e76fc0cc3cf742180a15ea30a01655e5d9952441",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
        "4895908fb678c09870c62e365e3e36094356da158ed4867e68c1af918bfe5c74",
        "4daf25711475345bba3326eb65ac074ad13b96798bf4bd295a284f56837f3ac0",
        "7d478223d8fcde6480339b8bbaadacf6b93d7007d04a13fbd30f71a80fd981a0",
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "c5dfddbc99d5359297177162fc4dba244c813c2b1d105bae18b52b8c9eca813e",
        "d9de3adc6f88fd297c319c8e5efae6a00c1606770b4d22bd8fdc95a7071b5251",
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
    ],
    "LGPL-2.0": [
        "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2",
        "385a4a1779762b2f8af3cae3a162a90af16c6abd3acd0bb25033939795672036",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b",
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "684877eb2f3bca14390d856de77a4f460f834e205479af45a87e5199584eb6c9",
        "8638c22b30a46e4a9e67fa3312cfac04ffa9bf5b17bee72da26e69d01aeb16ac",
        "9ccbf81e2fd78db81966e466a22ed39318d0a4b4550cd69d1144dcf09722ff10",
        "9e78fa98415a9a8c863589ab742457328d22cd2319bbf585de04b27baf33a2be",
        "a1d17eaee69b0acf82494ed25367a5de1fc23474406d17ff81a7b1ee484363e2",
        "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1",
    ],
    "LGPL-2.1": [
        "2ff74c6def0944d1e5b11fea11f505562f34e9910c887677cf00ff97c4982eb8",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47",
        "a9cc8dda4023821e198a2e1bee36afc3e68fce90828780c7bac37ffe33565e15",
        "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
        "d60838351ece426b2925c48b9fb2f926419d682c41e1de4bbbdf0681662423f3",
        "dc8b6c9ab0e6ecf96d4d23f6b79cf6e1936a974b7d6d715d68548a8a5d908c50",
        "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421",
        "e8ebe2513d0bd90d40bb6e894699a044e69aa9b44afada1fb47e767c3fed7f15",
        "f13ce8aa4b0cc0de7c3b73a95e705f217972ef8710e7c0a463342682e2e523de",
    ],
    "LGPL-3.0": [
        "3ce770135de37fc153de7af30789ebf6cf1e9ad54eb9b487647ea8aa9ccae9c2",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
        "ab1202917a49a52eb4671fc091c00933076c119053fff6e8b5849ca93d6b53b3",
    ],
    "MPL-1.1": [
        "3f0343dd4f3b064be36e0c6584737c9b7bb5c322721694563f9009e088ce96d1",
        "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b",
    ],
    "MPL-2.0": [
        "9eab7902f21bef0326dee4ed0cae1402c781cbf1f8e3dbeed6fbe176d641bb13",
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
}
