"""A small capture shared by the tests."""

# Made up for the test: 18 capture lines covering quoted numbers, an id above
# 2^53, retweets (a duplicate and a self-retweet), a broken or null
# retweeted_status, missing fields, junk, a notice, a blank line, a cut-off
# line and a one-element top-level array.
LINES = [
    '{"id":995397243426541569,"text":"¡Hola Mundo! hola mundo https://t.co/AbC","user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"1526150000001"}',
    '{"id":"2","text":" #Final: hola\\nmundo ","user":{"id":"2","name":"u2","followers_count":"0"},"lang":"es","timestamp_ms":1526150000002,"extra":[1]}',
    '{"id":3,"text":"Rock & roll\'s <3 a=b","user":{"id":3,"name":"u3","followers_count":1},"lang":"en","timestamp_ms":"3"}',
    '{"id":4,"text":"RT hola mundo","user":{"id":4,"name":"u4","followers_count":1},"retweeted_status":{"id":100,"user":{"id":10}},"lang":"es","timestamp_ms":"4"}',
    '{"id":4,"text":"RT hola mundo","user":{"id":4,"name":"u4","followers_count":1},"retweeted_status":{"id":100,"user":{"id":10}},"lang":"es","timestamp_ms":"4"}',
    '{"id":6,"text":"RT b","user":{"id":6,"name":"u6","followers_count":1},"retweeted_status":{"id":101,"user":{"id":10},"retweet_count":999},"lang":"ca","timestamp_ms":"6"}',
    '{"id":7,"text":"RT c","user":{"id":7,"name":"u7","followers_count":1},"retweeted_status":{"id":201,"user":{"id":20}},"lang":"ca","timestamp_ms":"7"}',
    '{"id":8,"text":"RT d","user":{"id":20,"name":"u20","followers_count":1},"retweeted_status":{"id":200,"user":{"id":20}},"lang":"ca","timestamp_ms":"8"}',
    '{"id":9,"text":"sin seguidores","user":{"id":9,"name":"u9"},"lang":"es","timestamp_ms":"9"}',
    '{"id":10,"text":"La canción","user":{"id":1,"name":"u1","followers_count":5},"retweeted_status":{"user":{"id":10}},"lang":"es","timestamp_ms":"10"}',
    '{"id":11,"text":"solo","retweeted_status":"oops","user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"11"}',
    '{"id":12,"text":"hola mundo","user":{"id":1,"name":"u1","followers_count":5},"retweeted_status":null,"lang":"ES","timestamp_ms":"12"}',
    '{"id":13,"text":null,"user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"13"}',
    '{"id":"x","text":"bad id","user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"14"}',
    '{"limit":{"track":7,"timestamp_ms":"15"}}',
    "",
    '{"id":17,"text":"cut short","user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"17"',
    '[{"id":18,"text":"in array","user":{"id":1,"name":"u1","followers_count":5},"lang":"es","timestamp_ms":"18"}]',
]
