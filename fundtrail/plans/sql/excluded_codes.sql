SELECT unnest(string_split(
    'Z1000 Z1100 Z1200 Z1300 Z1400 Z4100 Z4200 Z4300 Z4400 Z4500 Z5000 Z5100 Z5200 Z5300 '
    || 'Z9000 Z9100 Z9500 Z9600 Z9700 Z9800 Z9999', ' ')) AS catcode
