"""Small labelled pages in common layouts, made up to teach the page reader what is main text.

Elements with the attribute ``main`` hold the article; all other text is not
part of it. LONG, TEXT and SHORT stand for a long paragraph, a sentence or two
and a few words.
"""

LAYOUTS = [
    """<body><header class="site-header"><div class="logo">SHORT</div><ul class="menu"><li><a>SHORT</a><li><a>SHORT</a></ul></header>
    <div class="cookie-notice"><p>TEXT</p><button>SHORT</button></div>
    <main><div class="post"><h1 main>SHORT</h1><div class="meta">SHORT</div><div class="entry-content"><p main>LONG</p><p main>TEXT</p><h2 main>SHORT</h2><p main>LONG</p>
    <ul><li main>TEXT</li><li main>SHORT</li></ul><blockquote main>TEXT</blockquote><p main>TEXT</p></div><div class="share"><a>SHORT</a> <a>SHORT</a></div></div></main>
    <section id="comments" class="comments"><h3>SHORT</h3><ol class="comment-list"><li class="comment"><p>TEXT</p></li><li class="comment"><p>LONG</p></li></ol><form><label>SHORT</label></form></section>
    <aside class="sidebar widget"><h4>SHORT</h4><p>TEXT</p><ul><li><a>SHORT</a><li><a>SHORT</a></ul></aside><footer><p>TEXT</p></footer></body>""",
    """<body><nav class="navbar"><a>SHORT</a><a>SHORT</a></nav><div id="wrapper"><div id="sidebar"><div class="box">TEXT</div><div class="ads banner">TEXT</div></div>
    <div id="content"><h2 main>SHORT</h2><p main>TEXT</p><p main>LONG</p><div class="advert">TEXT</div><p main>LONG</p><p main>TEXT</p><table><tr><td main>SHORT</td><td main>TEXT</td></tr></table></div></div>
    <div class="related"><h3>SHORT</h3><a>TEXT</a><a>TEXT</a></div><div id="footer">SHORT</div></body>""",
    """<body><div class="top"><a>SHORT</a></div><article><header><h1 main>SHORT</h1><p class="byline">SHORT</p></header><p main>LONG</p><p main>TEXT</p><figure><figcaption main>TEXT</figcaption></figure>
    <div class="newsletter subscribe"><p>TEXT</p><form><label>SHORT</label><p>SHORT</p></form></div><p main>LONG</p><footer><p>SHORT</p></footer></article>
    <div class="discussion"><article class="comment"><p>LONG</p></article><article class="comment"><p>TEXT</p></article></div><footer class="site-footer"><ul><li><a>SHORT</a></ul><p>TEXT</p></footer></body>""",
    """<body><div role="banner">SHORT</div><div role="navigation"><ul><li><a>SHORT</a><li><a>SHORT</a><li><a>SHORT</a></ul></div><div role="main"><div class="article-body text"><p main>TEXT</p><p main>TEXT</p><pre main>TEXT</pre><p main>LONG</p></div></div>
    <div role="complementary"><p>TEXT</p><p>LONG</p></div><div class="consent popup">TEXT</div><div role="contentinfo">TEXT</div></body>""",
    """<body><table><tr><td class="left"><a>SHORT</a><br><a>SHORT</a></td><td><h1 main>SHORT</h1><p main>LONG</p><p main>LONG</p><p main>TEXT</p></td><td class="right promo">TEXT</td></tr></table><div class="copyright">SHORT</div></body>""",
    """<body><div class="header">SHORT</div><div class="story"><div class="story-text"><div main>LONG</div><div main>TEXT</div><div main>LONG</div></div></div><div class="reviews"><div class="user-review">TEXT</div><div class="reply">LONG</div></div><div class="notice alert">TEXT</div></body>""",
    """<body><nav>SHORT</nav><section class="article"><p main>TEXT</p></section><aside>TEXT</aside><footer>TEXT</footer></body>""",
    """<body><nav><ul><li><a>SHORT</a><li><a>SHORT</a></ul></nav><form class="search"><label>SHORT</label></form><footer>SHORT</footer></body>""",
]

SENTENCES = [
    "The council met on Tuesday to discuss the new bridge over the river.",
    "Nach langer Beratung stimmte der Rat dem Entwurf mit knapper Mehrheit zu.",
    "Les travaux commenceront au printemps, sous la conduite d'une entreprise locale!",
    "Los vecinos piden desde hace tiempo una solución para el tráfico.",
    "It was a quiet morning, and few people had come to see the boats leave.",
    "Prices rose by 3.5 % last year; wages did not.",
]
