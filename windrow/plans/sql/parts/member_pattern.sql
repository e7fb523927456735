-- One field of a JSON object, with groups for its name and its value. Values may nest two levels deep.
'\s*(' || {{string_pattern}} || ')\s*:\s*(' || {{string_pattern}} || '|' || {{number_pattern}}
    || '|true|false|null|[\[{](?:[^"\[\]{}]|' || {{string_pattern}}
    || '|[\[{](?:[^"\[\]{}]|' || {{string_pattern}} || ')*[\]}])*[\]}])\s*'
