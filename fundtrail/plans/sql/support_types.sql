SELECT replace(unnest(string_split(
    '10_ 10J 11_ 11J 12_ 13_ 15_ 15C 15E 15J 15Z 16C 16F 16G 16H 18G 18H 18J 18K 18L, 18U 19 19J '
    || '21Y 22H 22Y 22Z 23Y 24C 24E 24F 24G 24H 24I 24K 24P 24R 24T 24Z 28L 29_ '
    || '30_ 30F 30G 30J 30K 30T 31_ 31F 31G 31J 31K 31T 32 32F 32G 32J 32K 32T '
    || '40_ 40T 40Y 40Z 41_ 41T 41Y 41Z 42_ 42T 42Y 42Z', ' ')), '_', ' ') AS trans_type
